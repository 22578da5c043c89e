"""Working space under `spark.checkpoint.dir`, which every executor can reach.

Results that are needed more than once are written there as Parquet. Unlike cached blocks, they
outlive any executor, and they give the optimizer true sizes and prunable columns.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from rentfold.sources import files

SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_steps: ContextVar[ExitStack | None] = ContextVar("steps", default=None)
_writes: dict[SparkSession, tuple[str, int]] = {}
_writes_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Local sessions fall back to a temporary directory in the warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get(SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(f"set {SETTING} to a folder that all executors share")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/rentfold-{sc.applicationId}"
    if not files.exists(spark, folder):
        files.make_temporary_folder(spark, folder)
    return folder


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path for a job with no explicit output location."""
    return f"{get_checkpoint_folder(spark)}/rentfold-{label}-{uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet and read it back.

    The files are kept until the enclosing cleanup scope exits or, without one, until the application ends.
    """
    spark = df.sparkSession
    folder = new_output_path(spark, "staged")
    if (cleanup_stack := _steps.get()) is None:
        files.make_temporary_folder(spark, folder)
    else:
        cleanup_stack.enter_context(files.temporary_folder(spark, folder))
    with _shuffle_cleanup_enabled(spark):
        df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def passing_copies() -> Iterator[None]:
    """Delete all data staged within the block on exit. Intended for jobs that do not return a DataFrame."""
    with ExitStack() as cleanup_stack:
        token = _steps.set(cleanup_stack)
        try:
            yield
        finally:
            _steps.reset(token)


def stage_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_fn`, then immediately delete any intermediate data it staged."""
    with ExitStack() as cleanup_stack:
        token = _steps.set(cleanup_stack)
        try:
            result_df = build_fn()
        finally:
            _steps.reset(token)
        return staged(result_df)


def staged_with(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Stage `df` and return it with an aggregate metric observed during the write."""
    observation = Observation()
    staged_df = staged(df.observe(observation, metric.alias("measure")))
    return staged_df, observation.get["measure"]


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage `df` and return it with its row count."""
    return staged_with(df, count("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files.

    A staged result's shuffle files are never reused, so there is no need to wait for garbage collection.
    The setting is session-wide, so concurrent writes are reference-counted and the last one to finish
    restores the original value.
    """
    with _writes_lock:
        original_value, active_writes = _writes.get(spark) or (
            spark.conf.get(SHUFFLE_CLEANUP_CONF_KEY),
            0,
        )
        _writes[spark] = original_value, active_writes + 1
        spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        with _writes_lock:
            if active_writes := _writes.pop(spark)[1] - 1:
                _writes[spark] = original_value, active_writes
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF_KEY, original_value)
