"""Row-level lineage of every scraped card, from stored page to dashboard."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from rentfold.functions.dates import lookup_by_scrape_date
from rentfold.functions.pages import is_planned
from rentfold.operators.cards import (
    LISTING_CARDS,
    bronze_fields,
    explode_cards,
    with_cards,
)
from rentfold.operators.cleaning import parse_listings
from rentfold.operators.geocoding import places
from rentfold.operators.outliers import GOLD_OUTLIER_COLUMNS, stage_and_fit
from rentfold.operators.skew import salted_join
from rentfold.schemas import LISTING_COLUMNS, COORDINATE_COLUMNS
from rentfold.sources.lake import Lake
from rentfold.sources.scratch import passing_copies, staged
from rentfold.sources.tables import read_table, replace_table

CARD_KEYS = ("fetch_id", "card_index", "scrape_date")


def build_card_lineage(
    pages: DataFrame, lookup: DataFrame, lineage_path: str
) -> DataFrame:
    """Overwrite the lineage table with one row per card and fetch, holding its typed listing and `fate`.

    `fate` identifies the first step that drops the card: "unplanned" (page outside its date's range),
    "replaced" (superseded run), "incomplete", "unlocated" or "outlier". All other cards are
    "served", and their distinct listings match the published ones.

    Pages are parsed and cards geocoded only once. The outlier filters are fitted on the distinct
    listings and applied directly to each card's values, which avoids a join on all listing columns.
    """
    with passing_copies():
        parsed = with_cards(
            pages.select("fetch_id", "run_id", "scrape_date", "page_number", "html"),
            LISTING_CARDS,
            key="fetch_id",
        )
        planned_run = when(
            is_planned(col("scrape_date"), col("page_number")), col("run_id")
        )
        raw_cards = explode_cards(
            parsed.withColumn("planned_run", planned_run),
            "fetch_id",
            "scrape_date",
            "planned_run",
        )
        cards = staged(
            parse_listings(
                raw_cards.select(*CARD_KEYS, "planned_run", *bronze_fields()),
                *CARD_KEYS,
                "planned_run"
            )
        )

        latest_runs = dict(
            cards.dropna(subset="planned_run")
            .groupBy("scrape_date")
            .max("planned_run")
            .collect()
        )
        drop_reason = (
            when(col("planned_run").isNull(), "unplanned")
            .when(col("planned_run") != lookup_by_scrape_date(latest_runs), "replaced")
            .when(
                ~reduce(and_, (col(name).isNotNull() for name in LISTING_COLUMNS)),
                "incomplete",
            )
            .when(col("latitude").isNull(), "unlocated")
        )
        geocoded_cards = salted_join(cards, places(lookup), ["address"], "left")
        labeled_cards = staged(
            geocoded_cards.select(
                *CARD_KEYS,
                *LISTING_COLUMNS,
                *COORDINATE_COLUMNS,
                drop_reason.alias("dropped")
            )
        )

        geocoded_listings = (
            labeled_cards.filter(col("dropped").isNull())
            .select(*LISTING_COLUMNS, *COORDINATE_COLUMNS)
            .distinct()
        )
        _, outlier_filters = stage_and_fit(
            geocoded_listings.select(*GOLD_OUTLIER_COLUMNS), GOLD_OUTLIER_COLUMNS
        )
        outlier_status = when(
            reduce(
                and_, (outlier_filter.keeps() for outlier_filter in outlier_filters)
            ),
            "served",
        ).otherwise("outlier")
        outcome = coalesce("dropped", outlier_status).alias("fate")
        return replace_table(
            labeled_cards.select(*CARD_KEYS, *LISTING_COLUMNS, outcome), lineage_path
        )


def card_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every card from the stored pages, labeled with its drop reason or as served."""
    pages, lookup = (
        read_table(spark, data_dir, name) for name in ("stored_pages", "geocode_lookup")
    )
    return build_card_lineage(pages, lookup, Lake.fresh(spark).lineage)
