"""Compute a weekly rent index from flats observed more than once (the repeat-sales method).

Each flat is compared only with itself, so the index is unaffected by changes in the mix of flats crawled.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, log

from rentfold.functions.dates import week_start
from rentfold.operators.cleaning import get_apartment_observations
from rentfold.schemas import DATE, DOUBLE, FLAT_KEYS, LONG, build_schema
from rentfold.sources.tables import read_table

INDEX_SCHEMA = build_schema(week_start=DATE, pairs=LONG, rent_index=DOUBLE)


def aggregate_week_pairs(bronze: DataFrame) -> DataFrame:
    """Count consecutive observations of flats and sum their log price changes per (`earlier`, `later`) week pair.

    Price ratios outside [0.5, 2] are dropped as errors. The output size is bounded by the number of week pairs.
    """
    observations = get_apartment_observations(bronze, "scrape_date").where(
        col("price") > 0
    )
    weekly_prices = observations.groupBy(
        *FLAT_KEYS, week_start(col("scrape_date")).alias("later")
    ).agg(F.min("price").alias("price"))
    week_window = Window.partitionBy(*FLAT_KEYS).orderBy("later")
    ratio = col("price") / lag("price").over(week_window)
    pairs = weekly_prices.select(
        lag("later").over(week_window).alias("earlier"), "later", ratio.alias("ratio")
    )
    return (
        pairs.where(col("ratio").between(0.5, 2))
        .groupBy("earlier", "later")
        .agg(count("*").alias("pairs"), F.sum(log("ratio")).alias("change"))
    )


def _solve_normal_equations(summary: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations, one per week, for the weeks connected to the first week."""
    codes, weeks = pd.factorize(
        pd.concat([summary["earlier"], summary["later"]]), sort=True
    )
    earlier, later = np.split(codes, 2)
    adjacency = np.zeros((len(weeks), len(weeks)))
    adjacency[earlier, later] = adjacency[later, earlier] = summary["pairs"]
    net_log_change = np.bincount(
        codes, np.concatenate([-summary["change"], summary["change"]])
    )

    connected = np.arange(len(weeks)) == 0
    while (
        reachable := connected | adjacency[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.where(connected, 0.0, np.nan)
    laplacian = np.diag(adjacency.sum(axis=0)) - adjacency
    effects[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], net_log_change[free_indices]
    )
    pair_counts = adjacency.sum(axis=0).astype("int64")
    return pd.DataFrame(
        {"week_start": weeks, "pairs": pair_counts, "rent_index": 100 * np.exp(effects)}
    )


def rent_index(bronze: DataFrame) -> DataFrame:
    """Compute the rent index with the first week as 100. Weeks not connected to it through pairs get null."""
    return (
        aggregate_week_pairs(bronze)
        .groupBy()
        .applyInPandas(_solve_normal_equations, INDEX_SCHEMA)
    )


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly repeat-rent index from the raw listings."""
    return rent_index(read_table(spark, data_dir, "raw_listings"))
