"""Data quality reports: how cleaning affects the scraped values and how many rows it drops."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
)

from rentfold.functions.numbers import (
    digits_number,
    finite_or_null,
    first_amount,
    has_second_amount,
)
from rentfold.operators.cleaning import DIGIT_FIELDS, get_complete_listings, parse_field
from rentfold.operators.geocoding import get_located_listings
from rentfold.operators.outliers import (
    GOLD_OUTLIER_COLUMNS,
    apply_outlier_filters,
    fit_outlier_filters,
)
from rentfold.schemas import GOLD_SCHEMA, LISTING_COLUMNS, COORDINATE_COLUMNS
from rentfold.sources.scratch import staged
from rentfold.sources.serving import check_columns, has_null_value
from rentfold.sources.tables import read_table, table_path


def profile_field_quality(bronze: DataFrame) -> DataFrame:
    """Count null, empty, unparseable and usable values per date and field.

    An address is usable if it contains a comma, which is required to extract the neighborhood.
    """

    def build_field_counts(field: str) -> Column:
        text = col(field)
        is_usable = (
            text.contains(",") if field == "address" else parse_field(field).isNotNull()
        )
        return struct(
            lit(field).alias("field"),
            count_if(text.isNull()).alias("n_null"),
            count_if(text == "").alias("n_empty"),
            count_if(is_usable).alias("n_usable"),
        )

    daily_counts = bronze.groupBy("scrape_date").agg(
        count("*").alias("n_rows"),
        array(*map(build_field_counts, LISTING_COLUMNS)).alias("fields"),
    )
    return daily_counts.select("scrape_date", "n_rows", inline("fields")).selectExpr(
        "scrape_date",
        "field",
        "n_null",
        "n_empty",
        "n_rows - n_null - n_empty - n_usable AS n_unreadable",
        "n_usable",
        "n_usable / n_rows AS usable_share",
    )


def find_concatenated_digits(bronze: DataFrame) -> DataFrame:
    """Return raw values with extra digits after the first amount, along with their parsed silver values."""
    text = col("raw_text")
    multi_amount_values = bronze.unpivot(
        [], list(DIGIT_FIELDS), "field", "raw_text"
    ).filter(has_second_amount(text))
    return (
        multi_amount_values.groupBy("field", "raw_text")
        .count()
        .select(
            "field",
            "raw_text",
            first_amount(text).alias("first_number"),
            digits_number(text).alias("silver_value"),
            col("count").alias("n_rows"),
        )
    )


def sightings(bronze: DataFrame) -> DataFrame:
    """Return each silver listing's first and last scrape date, days seen and observation count."""
    daily_counts = (
        get_complete_listings(bronze, "scrape_date")
        .groupBy(*LISTING_COLUMNS, "scrape_date")
        .count()
    )
    return daily_counts.groupBy(*LISTING_COLUMNS).agg(
        F.min("scrape_date").alias("first_date"),
        F.max("scrape_date").alias("last_date"),
        count("*").alias("days_seen"),
        F.sum("count").alias("sightings"),
    )


def count_rows_by_stage(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count the rows retained and dropped at each stage of the refine run, parsing bronze only once."""
    observation = Observation()
    listing_counts = get_complete_listings(bronze).groupBy(*LISTING_COLUMNS).count()
    metrics = coalesce(F.sum("count"), lit(0)).alias("complete"), count("*").alias(
        "silver"
    )
    silver = staged(listing_counts.observe(observation, *metrics).drop("count"))
    located = staged(get_located_listings(silver, lookup).select(*GOLD_OUTLIER_COLUMNS))
    outlier_filters = fit_outlier_filters(located, GOLD_OUTLIER_COLUMNS)

    stages = ["bronze", "complete", "silver", "located", *GOLD_OUTLIER_COLUMNS]
    known_counts = [
        bronze.count(),
        observation.get["complete"],
        observation.get["silver"],
        *(f.rows for f in outlier_filters),
    ]
    stage_counts = [
        *(lit(row_count).cast("long") for row_count in known_counts),
        col("gold"),
    ]
    stage_structs = (
        struct(
            lit(index + 1).alias("stage_no"),
            lit(stage).alias("stage"),
            stage_counts[index].alias("n_rows"),
            (stage_counts[max(index - 1, 0)] - stage_counts[index]).alias("n_dropped"),
        )
        for index, stage in enumerate(stages)
    )
    gold_count_df = apply_outlier_filters(located, outlier_filters).agg(
        count("*").alias("gold")
    )
    return gold_count_df.select(inline(array(*stage_structs)))


def build_contract_report(exports: DataFrame) -> DataFrame:
    """Count nulls and suspect values (empty strings, NaN and infinity) per export and serving column."""
    check_columns(exports.drop("export_id").schema)

    def build_column_counts(name: str) -> Column:
        value = col(name)
        if name in COORDINATE_COLUMNS:
            is_suspect = value.isNotNull() & finite_or_null(value).isNull()
        else:
            is_suspect = (
                value == "" if name in ("address", "neighborhood") else lit(False)
            )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_null"),
            count_if(is_suspect).alias("n_suspect"),
        )

    per_export = exports.groupBy("export_id").agg(
        array(*map(build_column_counts, GOLD_SCHEMA.names)).alias("findings"),
        (count_if(has_null_value()) == 0).alias("export_valid"),
    )
    return per_export.select("export_id", inline("findings"), "export_valid")


def compute_export_churn(exports: DataFrame) -> DataFrame:
    """Count each export's distinct listings and those kept, added and removed since the previous export.

    `churn` is the Jaccard distance: the fraction of the two exports' listings found in only one of them.
    Each window partition, whether per listing or global, holds at most one row per export.
    """
    export_listings = exports.select("export_id", *LISTING_COLUMNS).distinct()
    last_seen_export_id = lag("export_id").over(
        Window.partitionBy(*LISTING_COLUMNS).orderBy("export_id")
    )
    counts_by_last_seen = (
        export_listings.select("export_id", last_seen_export_id.alias("last_in"))
        .groupBy("export_id", "last_in")
        .count()
    )
    export_counts = counts_by_last_seen.groupBy("export_id").agg(
        F.sum("count").alias("listings"),
        F.max(struct("last_in", "count")).alias("nearest"),
    )
    export_window = Window.orderBy("export_id")
    with_previous = export_counts.withColumns(
        {
            "previous_export_id": lag("export_id").over(export_window),
            "previous": lag("listings", default=0).over(export_window),
        }
    ).withColumn(
        "kept", expr("if(nearest.last_in = previous_export_id, nearest.count, 0)")
    )
    return with_previous.selectExpr(
        "export_id",
        "previous_export_id",
        "listings",
        "kept",
        "listings - kept AS added",
        "previous - kept AS removed",
        "1 - kept / (listings + previous - kept) AS churn",
    )


def field_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of missing, unparseable and usable values for each scraped field."""
    return profile_field_quality(read_table(spark, data_dir, "raw_listings"))


def digit_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that silver misparses by concatenating digits from cents, ranges or units."""
    return find_concatenated_digits(read_table(spark, data_dir, "raw_listings"))


def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how often each distinct listing was scraped."""
    return sightings(read_table(spark, data_dir, "raw_listings"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows retained and dropped at each stage from bronze to gold."""
    bronze, lookup = (
        read_table(spark, data_dir, name) for name in ("raw_listings", "geocode_lookup")
    )
    return count_rows_by_stage(bronze, lookup)


def serving_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which gold exports satisfy the serving contract and which columns violate it."""
    return build_contract_report(
        spark.read.parquet(table_path(data_dir, "gold_exports"))
    )


def gold_export_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the serving table each export would replace, which null checks cannot detect."""
    return compute_export_churn(read_table(spark, data_dir, "gold_exports"))
