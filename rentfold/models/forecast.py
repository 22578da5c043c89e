"""Forecasts of each neighborhood's weekly rent per square metre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    log,
    median,
    percentile,
    sequence,
    sqrt,
)

from rentfold.functions.dates import week_start
from rentfold.operators.cleaning import get_complete_listings, filter_with_neighborhood
from rentfold.operators.ordered import compute_medians
from rentfold.reports.market import latest_date
from rentfold.schemas import LISTING_COLUMNS
from rentfold.sources.scratch import staged
from rentfold.sources.tables import read_table

HORIZON_WEEKS = 4
# Fraction of weight a level retains per week of age. The first approximates a naive last-value forecast.
DECAY_FACTORS = (0.01, 0.5, 0.8, 0.95)


def compute_weekly_levels(bronze: DataFrame) -> DataFrame:
    """Compute median rent per square metre and distinct listing count (`n_rows`) by neighborhood and week."""
    valid_df = get_complete_listings(bronze, "scrape_date").filter(
        "price > 0 AND floor_size > 0"
    )
    listings = valid_df.select(
        *LISTING_COLUMNS, week_start(col("scrape_date")).alias("week_start")
    ).distinct()
    rent_per_sqm = col("price") / col("floor_size")
    return compute_medians(
        filter_with_neighborhood(listings),
        ["neighborhood", "week_start"],
        {"level": rent_per_sqm},
    )


def smooth_levels(levels: DataFrame, decay_factors: tuple[float, ...]) -> DataFrame:
    """Compute `forecasts` per neighborhood: one weighted median of its levels for each decay factor.

    Recent weeks and weeks with more listings get more weight, so a week with a single outlier price does not skew the result.
    """
    age_weeks = (
        datediff(
            F.max("week_start").over(Window.partitionBy("neighborhood")), "week_start"
        )
        / 7
    )
    weights = (
        floor(1000 * sqrt("n_rows") * F.pow(lit(decay), col("age")))
        for decay in decay_factors
    )
    forecasts = array(*(percentile("level", 0.5, weight) for weight in weights))
    return (
        levels.withColumn("age", age_weeks)
        .groupBy("neighborhood")
        .agg(forecasts.alias("forecasts"))
    )


def select_decay_factor(levels: DataFrame) -> float:
    """Select the decay factor with the lowest median forecast error on the last weeks of `levels`."""
    is_train = col("weeks_ago") >= 2 * HORIZON_WEEKS
    validation_df = levels.filter(~is_train).join(
        smooth_levels(levels.filter(is_train), DECAY_FACTORS), "neighborhood"
    )
    errors = (
        F.abs(log(col("forecasts")[i] / col("level")))
        for i in range(len(DECAY_FACTORS))
    )
    median_errors = validation_df.agg(
        *(median(F.round(error, 4)) for error in errors)
    ).first()
    return (
        DECAY_FACTORS[0]
        if None in median_errors
        else min(zip(median_errors, DECAY_FACTORS))[1]
    )


def backtest(bronze: DataFrame) -> DataFrame:
    """Return forecast and actual levels for the last four weeks, training only on earlier weeks."""
    last_week = week_start(latest_date(bronze))
    weekly_df = compute_weekly_levels(bronze).withColumn("last_week", last_week)
    levels = staged(
        weekly_df.withColumn("weeks_ago", datediff("last_week", "week_start") / 7)
    )
    train_df = levels.filter(col("weeks_ago") >= HORIZON_WEEKS)

    week_offsets = explode(sequence(lit(0), lit(HORIZON_WEEKS - 1)))
    forecasts = (
        smooth_levels(train_df, (select_decay_factor(train_df),))
        .withColumn("back", week_offsets)
        .select(
            "neighborhood",
            date_sub(last_week, 7 * col("back")).alias("week_start"),
            col("forecasts")[0].alias("forecast"),
        )
    )
    actuals = levels.select("neighborhood", "week_start", col("level").alias("actual"))
    return forecasts.join(actuals, ["neighborhood", "week_start"], "left").select(
        *actuals.columns, "forecast"
    )


def rent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighborhood's four-week rent forecast alongside the scraped actuals."""
    return backtest(read_table(spark, data_dir, "raw_listings"))
