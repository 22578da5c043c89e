"""Extract listing cards from a table of HTML pages.

Pages are parsed in the tasks that scan them, and only the extracted text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, posexplode, udf
from pyspark.sql.types import ArrayType

from rentfold.functions.addresses import WHITESPACE
from rentfold.functions.markup import CardExtractor
from rentfold.operators.skew import ensure_min_parallelism
from rentfold.schemas import LISTING_COLUMNS, TEXT, build_schema


@dataclass(frozen=True)
class CardLayout:
    """The `CardExtractor` selectors for a site's cards and their fields.

    Fields in `trimmed` are stripped of leading and trailing whitespace.
    """

    card: str
    fields: Mapping[str, str]
    trimmed: frozenset[str] = field(default_factory=frozenset)

    def with_fallbacks(self, fallbacks: Mapping[str, str]) -> "CardLayout":
        """Return a copy in which each given field selector has a fallback for when it matches nothing."""
        paths = {name: path.split(" ") for name, path in self.fields.items()}
        if unknown := set(fallbacks).difference(*paths.values()):
            raise ValueError(f"no field uses {', '.join(sorted(unknown))}")
        replacements = {
            selector: f"{selector}|{fallback}"
            for selector, fallback in fallbacks.items()
        }
        return replace(
            self,
            fields={
                name: " ".join(map(replacements.get, path, path))
                for name, path in paths.items()
            },
        )


# Selectors for the rental site's search results.
LISTING_CARDS = CardLayout(
    card=".l-card__content",
    fields={
        "price": "div.listing-price p.l-text--variant-body-small",
        "total_price": "div.listing-price p.l-text--variant-heading-small",
        "street": "section.card__location p.card__street",
        "locality": "section.card__location h2.card__address",
        "floor_size": "p[itemprop=floorSize]",
        "number_of_rooms": "p[itemprop=numberOfRooms]",
        "number_of_bathrooms": "p[itemprop=numberOfBathroomsTotal]",
    },
    trimmed=frozenset({"floor_size", "number_of_rooms", "number_of_bathrooms"}),
)
CARD_EXTRAS = CardLayout(
    card=LISTING_CARDS.card,
    fields={
        "fees": "p.card__fees",
        "parking": "p[itemprop=numberOfParkingSpaces]",
        "description": "p.card__description",
    },
    trimmed=frozenset({"parking"}),
)


def with_cards(
    pages: DataFrame, layout: CardLayout, key: str | None = None
) -> DataFrame:
    """Replace each page's `html` with `cards`, an array of the text fields extracted from each card.

    A missing element yields null and an empty one yields "". Pages are deduplicated on `key` if
    given. Supports batch and streaming input; other columns pass through.
    """
    parsed = _parse_pages(
        pages if pages.isStreaming else ensure_min_parallelism(pages), layout
    )
    return parsed.dropDuplicates([key]) if key else parsed


def _parse_pages(pages: DataFrame, layout: CardLayout) -> DataFrame:
    """Parse pages with a non-Arrow UDF, so each worker holds batches of 100 pages rather than 10,000."""
    extractor = CardExtractor(layout.card, layout.fields)
    trim_flags = [name in layout.trimmed for name in layout.fields]

    @udf(
        returnType=ArrayType(build_schema(**dict.fromkeys(layout.fields, TEXT))),
        useArrow=False,
    )
    def extract_cards(html: str | None) -> list[tuple]:
        return [
            tuple(
                text.strip(WHITESPACE) if trim and text else text
                for text, trim in zip(card, trim_flags)
            )
            for card in extractor.cards(html or "")
        ]

    # Mark the UDF nondeterministic so the optimizer does not copy it into later filters and parse each page twice.
    return pages.withColumn("cards", extract_cards.asNondeterministic()("html")).drop(
        "html"
    )


def explode_cards(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the output of `with_cards` to one row per card, with a zero-based `card_index` in page order."""
    cards = parsed.select(
        *passthrough_cols, posexplode("cards").alias("card_index", "card")
    )
    return cards.select(*passthrough_cols, "card_index", "card.*")


def bronze_fields(column_mapping: Mapping[str, str] | None = None) -> list[Column]:
    """Return the six bronze string columns for a `LISTING_CARDS` row, with "" for missing values.

    `column_mapping` maps field names to source column names where they differ.
    """
    columns = {
        name: col((column_mapping or {}).get(name, name))
        for name in LISTING_CARDS.fields
    }
    columns["address"] = concat(columns["street"], lit(", "), columns["locality"])
    return [coalesce(columns[name], lit("")).alias(name) for name in LISTING_COLUMNS]
