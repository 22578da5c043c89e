"""Output locations for the nightly jobs."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from rentfold.sources.scratch import new_output_path


@dataclass(frozen=True)
class Lake:
    """The data lake's root directory and the `database.table` that the gold layer is published to."""

    root: str
    table: str = "rentals.listings"

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake in shared scratch storage, with a unique database name."""
        return cls(new_output_path(spark, "lake"), f"rentfold_{uuid4().hex}.listings")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    @property
    def answers(self) -> str:
        return f"{self.root}/geocoder_answers"

    @property
    def lookup(self) -> str:
        return f"{self.root}/geocode_lookup"

    @property
    def unmatched(self) -> str:
        return f"{self.root}/unmatched_addresses"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def lineage(self) -> str:
        return f"{self.root}/card_lineage"

    @property
    def flats(self) -> str:
        return f"{self.root}/flats"
