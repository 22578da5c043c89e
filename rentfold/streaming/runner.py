"""Shared streaming utilities: file sources, restartable runs and idempotent sinks.

Each job stores its checkpoint and tables in one directory. It processes all available files and
then stops; rerunning it with the same directory resumes from the checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rentfold import schemas
from rentfold.sources.scratch import new_output_path
from rentfold.sources.swaps import recover_pending_swaps, is_committed, swap_files
from rentfold.sources.tables import read_if_present, replace_table, table_path
from rentfold.sources.versioned import UpsertTable

# Unbounded state outgrows the heap, so default to RocksDB unless the session overrides these settings.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table from `schemas.TABLE_SCHEMAS`, using a glob so it can be a file or a directory."""
    parent_dir, _, file_name = table_path(data_dir, table_name).rpartition("/")
    return read_parquet_stream(
        spark, f"{parent_dir}/{{{file_name}}}", schemas.TABLE_SCHEMAS[table_name]
    )


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all available data is processed. If one fails, stop them all."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    queries = []
    try:
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_DEFAULTS[key])
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in writers
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class StreamFolder:
    """Root directory of a streaming job, holding the data and checkpoint of each named output."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "StreamFolder":
        return cls(spark, new_output_path(spark, "stream"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, self.path(name), schema, keys)

    def read(self, name: str, schema: StructType) -> DataFrame:
        recover_pending_swaps(self.spark, self.path(name))
        return read_if_present(self.spark, self.path(name), schema)

    def appending(
        self, name: str, df: DataFrame, *partition_by: str
    ) -> DataStreamWriter:
        """Return a writer that appends to plain Parquet exactly once, using one named swap per batch.

        Spark's file sink would track the files in a metadata log, which prevents compaction.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            output_path = self.path(name)
            swap_name = f"batch-{batch_id}"
            recover_pending_swaps(spark, output_path)
            if is_committed(spark, output_path, swap_name):
                # The batch is already committed, but must still be consumed to update the streaming state.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                swap_files(
                    spark,
                    output_path,
                    batch_df.write.partitionBy(*partition_by).parquet,
                    name=swap_name,
                )

        return self.each_batch(name, df, append_batch)

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Return a `foreachBatch` writer. The handler must be idempotent, as batches can be replayed."""
        return (
            self._writer(name, df).outputMode(output_mode).foreachBatch(batch_handler)
        )

    def write_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition of the output. A replay overwrites that partition."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/batch={batch_id}")

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result in a scratch directory that the next batch overwrites."""
        return replace_table(df, f"{self.root}/scratch/{name}")

    def keep_current(
        self,
        name: str,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        *extra_writers: DataStreamWriter,
    ) -> DataFrame:
        """Run a streaming aggregation, upsert its changed groups and return the table."""
        table = self.table(name, aggregated_df.schema, keys)
        run_available_now(
            self.spark,
            self.each_batch(name, aggregated_df, table.upsert, "update"),
            *extra_writers,
        )
        return table.read()

    def _writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoints/{name}"
        )
