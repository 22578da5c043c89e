"""Reports on the cards extracted from stored pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    struct,
    when,
)

from rentfold.functions.numbers import first_amount
from rentfold.operators.cards import (
    CARD_EXTRAS,
    LISTING_CARDS,
    CardLayout,
    explode_cards,
    with_cards,
)
from rentfold.sources.tables import read_table

ARTICLE_LAYOUT = CardLayout(
    card="article", fields={"title": "h1", "first_paragraph": "p", "emphasis": "p b"}
)
CARD_PRICE_LAYOUT = CardLayout(
    card=LISTING_CARDS.card,
    fields={
        "price": LISTING_CARDS.fields["price"],
        "total_price": LISTING_CARDS.fields["total_price"],
        "fees": CARD_EXTRAS.fields["fees"],
    },
)

# Match the labels in a card's fee line, e.g. `Cond. R$ 1.192 • IPTU R$ 38`.
BUILDING_FEE_PATTERN = r"Cond\. R\$[ \xa0]"
PROPERTY_TAX_PATTERN = r"IPTU R\$[ \xa0]"


def extract_page_cards(
    pages: DataFrame, layout: CardLayout, key_column: str
) -> DataFrame:
    """Return one row per card of each distinct page, with `key_column`, `card_index` and the layout's fields."""
    return explode_cards(
        with_cards(pages.select(key_column, "html"), layout, key_column), key_column
    )


def parse_card_extras(pages: DataFrame) -> DataFrame:
    """Parse each card's building fee, property tax, parking spots and description, if present."""
    parking = col("parking")
    return extract_page_cards(pages, CARD_EXTRAS, "fetch_id").select(
        "fetch_id",
        "card_index",
        first_amount(col("fees"), after=BUILDING_FEE_PATTERN).alias("building_fee"),
        first_amount(col("fees"), after=PROPERTY_TAX_PATTERN).alias("property_tax"),
        when(parking.rlike(r"^[0-9]+\z"), parking.try_cast("int")).alias(
            "parking_spots"
        ),
        "description",
    )


def reconcile_prices(pages: DataFrame) -> DataFrame:
    """Reconcile each card's total against its rent plus fees, and aggregate by date and verdict.

    The verdict is `unpriced` if the rent or total is missing, `below_rent` if the total is less than the
    rent, `no_fees` if no fee is stated, and otherwise `adds_up` or `differs`. `avg_gap` is the mean of
    the total minus the rent and stated fees. Cents are dropped when parsing amounts.
    """
    parsed = with_cards(
        pages.select("fetch_id", "scrape_date", "html"), CARD_PRICE_LAYOUT, "fetch_id"
    )
    amounts = struct(
        first_amount(col("price")).cast("long").alias("rent"),
        first_amount(col("total_price")).alias("total"),
        first_amount(col("fees"), after=BUILDING_FEE_PATTERN).alias("fee"),
        first_amount(col("fees"), after=PROPERTY_TAX_PATTERN).alias("tax"),
    )
    cards = explode_cards(parsed, "scrape_date").select(
        "scrape_date", inline(array(amounts))
    )
    discrepancy = expr("total - rent - coalesce(fee, 0) - coalesce(tax, 0)")
    verdict = (
        when(discrepancy.isNull(), "unpriced")
        .when(col("total") < col("rent"), "below_rent")
        .when(coalesce("fee", "tax").isNull(), "no_fees")
        .when(discrepancy == 0, "adds_up")
        .otherwise("differs")
    )
    return cards.groupBy("scrape_date", verdict.alias("verdict")).agg(
        count("*").alias("cards"), avg(discrepancy).alias("avg_gap")
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all cards from the stored pages. Missing elements yield null and empty elements yield ""."""
    return extract_page_cards(
        read_table(spark, data_dir, "stored_pages"), LISTING_CARDS, "fetch_id"
    )


def extract_card_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four card fields that bronze omits from the stored pages."""
    return parse_card_extras(read_table(spark, data_dir, "stored_pages"))


def card_price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile card totals to catch selectors that match the wrong amount, which null checks cannot detect."""
    return reconcile_prices(read_table(spark, data_dir, "stored_pages"))


def extract_with_selectors(
    spark: SparkSession, data_dir: str, layout: CardLayout = ARTICLE_LAYOUT
) -> DataFrame:
    """Run the card extractor on another site using the selectors in `layout`. Extracts articles by default."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return explode_cards(with_cards(pages, layout), "page_id")
