"""SparkSession setup for the CLI and scripts. The library itself works with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Listing files are highly compressed, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column takes longer than planning most reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings share the codegen cache across a job's many short queries and streaming sessions.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    name: str = "rentfold", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are configured by `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )
