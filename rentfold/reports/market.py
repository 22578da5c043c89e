"""Time series reports on prices, time on market, supply and distribution drift.

Rows are first aggregated to one per flat and date, so each flat's window partition is bounded by the
number of dates, regardless of how often the flat was scraped.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
)

from rentfold.functions.dates import month_start, week_start
from rentfold.functions.numbers import digits_number
from rentfold.operators.cleaning import (
    DIGIT_FIELDS,
    get_complete_listings,
    get_apartment_observations,
    filter_with_neighborhood,
)
from rentfold.operators.ordered import compute_medians, with_running_totals
from rentfold.plans.refine import to_gold
from rentfold.schemas import FLAT_KEYS, LISTING_COLUMNS
from rentfold.sources.scratch import staged, new_output_path
from rentfold.sources.tables import read_table, replace_table

# Flats are scraped weekly, so this lets a flat miss one crawl and still count as listed.
MAX_GAP_DAYS = 14


def latest_date(bronze: DataFrame) -> Column:
    """Return the latest scrape date across all rows, including incomplete ones, as a scalar subquery."""
    return bronze.agg(F.max("scrape_date")).scalar()


def _flat_date_window() -> Window:
    return Window.partitionBy(*FLAT_KEYS).orderBy("scrape_date")


def build_price_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with a new version whenever a flat's cheapest daily offer changes."""
    # Pack both prices into one long to keep hash aggregation. They are non-negative, so ordering is preserved.
    packed_prices = shiftleft(col("price").cast("long"), 32) + col("total_price")
    daily = (
        get_apartment_observations(bronze, "scrape_date")
        .groupBy(*FLAT_KEYS, "scrape_date")
        .agg(F.min(packed_prices).alias("offer"))
    )
    has_changed = ~col("offer").eqNullSafe(lag("offer").over(_flat_date_window()))
    price = shiftright("offer", 32).cast("int")
    return (
        daily.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            *FLAT_KEYS,
            row_number().over(_flat_date_window()).alias("version"),
            price.alias("price"),
            (col("offer") % 2**32).cast("int").alias("total_price"),
            col("scrape_date").alias("valid_from"),
            lead("scrape_date").over(_flat_date_window()).alias("valid_to"),
            lag(price).over(_flat_date_window()).alias("previous_price"),
        )
    )


def spells(bronze: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Sessionize each flat's observations into spells, splitting on gaps over `max_gap_days`, and flag open ones."""
    daily = (
        get_apartment_observations(bronze, "scrape_date")
        .groupBy(*FLAT_KEYS, "scrape_date")
        .agg(F.min("price").alias("price"))
    )
    gap_days = datediff("scrape_date", lag("scrape_date").over(_flat_date_window()))
    flat_spells = (
        daily.withColumn("gap", gap_days)
        .withColumn(
            "spell", count_if(col("gap") > max_gap_days).over(_flat_date_window())
        )
        .groupBy(*FLAT_KEYS, "spell")
        .agg(
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
            datediff(F.max("scrape_date"), F.min("scrape_date")).alias("days_listed"),
            count("*").alias("days_seen"),
            min_by("price", "scrape_date").alias("first_price"),
            max_by("price", "scrape_date").alias("last_price"),
        )
    )
    still_open = datediff(latest_date(bronze), "last_date") <= max_gap_days
    return flat_spells.withColumn("still_open", still_open).drop("spell")


def compute_survival_curves(flat_spells: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival estimates per room count, at each duration where a spell ended."""
    duration_counts = flat_spells.groupBy("number_of_rooms", "days_listed").agg(
        count("*").alias("spells"), count_if(~col("still_open")).alias("ended")
    )
    rooms_window = Window.partitionBy("number_of_rooms")
    at_risk = F.sum("spells").over(rooms_window.orderBy(desc("days_listed")))
    survival = product(1 - col("ended") / col("at_risk")).over(
        rooms_window.orderBy("days_listed")
    )
    return (
        duration_counts.select(
            "number_of_rooms", "days_listed", at_risk.alias("at_risk"), "ended"
        )
        .filter(col("ended") > 0)
        .withColumn("still_listed_share", survival)
    )


def compute_weekly_flows(bronze: DataFrame) -> DataFrame:
    """Count active, newly listed and delisted flats per neighborhood and week."""
    observations = get_apartment_observations(bronze, "scrape_date").select(
        *FLAT_KEYS, week_start(col("scrape_date")).alias("week")
    )
    week = col("week")
    current_week = struct(week.alias("week_start"), lit(True).alias("now"))
    next_week = struct(date_add(week, 7).alias("week_start"), lit(False).alias("now"))
    presence = (
        observations.select(*FLAT_KEYS, inline(array(current_week, next_week)))
        .groupBy(*FLAT_KEYS, "week_start")
        .agg(F.max("now").alias("this_week"), (~F.min("now")).alias("last_week"))
    )
    flows = (
        filter_with_neighborhood(presence)
        .groupBy("neighborhood", "week_start")
        .agg(
            count_if("this_week").alias("active"),
            count_if(~col("last_week")).alias("arrived"),
            count_if(~col("this_week")).alias("gone"),
        )
    )
    return flows.filter(col("week_start") <= latest_date(bronze))


def compute_monthly_trend(bronze: DataFrame) -> DataFrame:
    """Compute exact median rents over distinct listings per neighborhood and month."""
    valid_listings = get_complete_listings(bronze, "scrape_date").filter(
        col("floor_size") > 0
    )
    listings = valid_listings.select(
        *LISTING_COLUMNS, month_start(col("scrape_date")).alias("month_start")
    ).distinct()
    monthly = compute_medians(
        filter_with_neighborhood(listings),
        ["neighborhood", "month_start"],
        {
            "median_price": col("price"),
            "median_rent_per_m2": col("price") / col("floor_size"),
        },
    )
    month_window = Window.partitionBy("neighborhood").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    ratio = try_divide(
        "median_rent_per_m2", lag("median_rent_per_m2").over(month_window)
    )
    return monthly.withColumnRenamed("n_rows", "listings").withColumn(
        "vs_previous_month", when(is_consecutive, ratio)
    )


def count_weekly_values(bronze: DataFrame) -> DataFrame:
    """Count occurrences of each `value` per `field` and `week`.

    Raw strings have low cardinality, so they are aggregated before parsing.
    """
    weekly = bronze.select(week_start(col("scrape_date")).alias("week"), *DIGIT_FIELDS)
    text_counts = (
        weekly.unpivot("week", list(DIGIT_FIELDS), "field", "text")
        .groupBy("field", "week", "text")
        .count()
    )
    value_counts = text_counts.select(
        "field",
        "week",
        explode(array(digits_number(col("text")))).alias("value"),
        "count",
    )
    return value_counts.filter(col("value").isNotNull())


def compute_distribution_drift(bronze: DataFrame) -> DataFrame:
    """Compute the exact week-over-week Kolmogorov-Smirnov distance for each field."""
    comparison_rows = expr(
        "array((week AS week_start, count AS now, 0L AS earlier),"
        " (date_add(week, 7) AS week_start, 0L AS now, count AS earlier))"
    )
    value_counts = staged(count_weekly_values(bronze)).select(
        "field", "value", inline(comparison_rows)
    )
    cumulative_counts = with_running_totals(
        value_counts, ["field", "week_start"], "value", ["now", "earlier"]
    )
    sample_sizes = col("now_total").alias("n_values"), col("earlier_total").alias(
        "n_previous"
    )
    return (
        cumulative_counts.filter("now_total > 0 AND earlier_total > 0")
        .groupBy("field", "week_start", *sample_sizes)
        .agg(
            expr(
                "max(abs(now_through / now_total - earlier_through / earlier_total)) AS ks_distance"
            )
        )
    )


def compute_active_profiles(
    bronze: DataFrame, lookup: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compute the count and mean total price per neighborhood, for all gold listings and for active ones.

    A listing is active if it was seen within `max_gap_days` of the latest scrape date.
    """
    last_seen = (
        get_complete_listings(bronze, "scrape_date")
        .groupBy(*LISTING_COLUMNS)
        .agg(F.max("scrape_date").alias("last_date"))
    )
    gold = to_gold(staged(last_seen), lookup)
    is_active = col("live")
    return (
        gold.withColumn(
            "live", datediff(latest_date(bronze), "last_date") <= max_gap_days
        )
        .groupBy("neighborhood")
        .agg(
            count("*").alias("listings"),
            count_if(is_active).alias("live_listings"),
            (count_if(~is_active) / count("*")).alias("stale_share"),
            avg("total_price").alias("avg_total_price"),
            avg(when(is_active, col("total_price"))).alias("live_avg_total_price"),
        )
    )


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def flat_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize each flat's price history, with validity dates, as a table."""
    return replace_table(
        build_price_history(_read_bronze(spark, data_dir)),
        output or new_output_path(spark, "prices"),
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time on market for each period in which a flat was listed."""
    return spells(_read_bronze(spark, data_dir))


def time_on_market_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-on-market survival curves per room count, treating still-listed flats as right-censored."""
    return compute_survival_curves(spells(_read_bronze(spark, data_dir)))


def weekly_market_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly supply, inflow and outflow of flats per neighborhood."""
    return compute_weekly_flows(_read_bronze(spark, data_dir))


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's median rent per square metre by month."""
    return compute_monthly_trend(_read_bronze(spark, data_dir))


def rent_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in price and size distributions to detect market shifts and scraper faults."""
    return compute_distribution_drift(_read_bronze(spark, data_dir))


def live_neighborhood_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current costs per neighborhood. Gold retains every listing, so its averages include stale ones."""
    return compute_active_profiles(
        _read_bronze(spark, data_dir), read_table(spark, data_dir, "geocode_lookup")
    )
