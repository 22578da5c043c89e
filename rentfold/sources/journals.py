"""A table of service responses that tasks checkpoint incrementally as they make calls.

Spark commits a task's output only if the task succeeds, and the calls can take hours. Each task therefore
writes its responses in small batches to the run's journal under the table's `_journals` directory, and a
retried task resumes from there. When the run finishes, the journal is compacted into a few table files.
If a run is killed, the next job to open the table recovers its journal. Executors access the directory
through Arrow file systems, which support shared disks, HDFS and common object stores.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentfold.sources import files
from rentfold.sources.swaps import recover_pending_swaps, is_committed, swap_files
from rentfold.sources.tables import read_if_present

JOURNALS, STOP = "_journals", "_stop"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Journal:
    """A task-side handle to one run's journal directory. `location` must be a fully qualified URI."""

    location: str
    schema: pa.Schema

    def of_task(self, number: int) -> "TaskJournal":
        scheme, _, path = self.location.partition(":")
        file_system, root = fs.FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
        )
        return TaskJournal(file_system, root, number, self.schema)


class TaskJournal:
    """One task's rows across all attempts. Each file is named after the cumulative row count (`stored`)."""

    def __init__(
        self, file_system: fs.FileSystem, root: str, number: int, schema: pa.Schema
    ):
        self._file_system = file_system
        self._schema = schema
        self._folder = f"{root}/{number}"
        self._stop = f"{root}/{STOP}"
        existing_files = file_system.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        )
        self.stored = max(
            (int(file.base_name.split(".")[0] or 0) for file in existing_files),
            default=0,
        )

    def append(self, rows: list[dict]) -> None:
        """Write rows to a hidden temporary file, then rename it so readers never see a partial file."""
        self._file_system.create_dir(self._folder)
        temp_path = f"{self._folder}/.{uuid4().hex}"
        pq.write_table(
            pa.Table.from_pylist(rows, self._schema),
            temp_path,
            filesystem=self._file_system,
        )
        self.stored += len(rows)
        self._file_system.move(temp_path, f"{self._folder}/{self.stored}.parquet")

    def stop_all(self) -> None:
        self._file_system.open_output_stream(self._stop).close()

    def is_stopped(self) -> bool:
        return self._file_system.get_file_info(self._stop).is_file


@dataclass(frozen=True)
class ReplyTable:
    """A plain Parquet directory to which each run's journal is appended."""

    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Recover any journals left by interrupted runs, then return all responses."""
        recover_pending_swaps(self.spark, self.folder)
        journal_files = files.sizes(self.spark, f"{self.folder}/{JOURNALS}")
        for run_id in sorted({path.partition("/")[0] for path in journal_files}):
            if not is_committed(self.spark, self.folder, run_id):
                paths = [
                    f"{JOURNALS}/{path}"
                    for path in journal_files
                    if path.startswith(f"{run_id}/")
                ]
                self._take_in(paths, replaced=paths)
        return read_if_present(self.spark, self.folder, self.schema)

    @contextmanager
    def journal(self) -> Iterator[Journal]:
        """Yield a new journal and commit it to the table when the block exits.

        If the block raises, tasks may still be writing. A stop marker signals them to stop, and the
        journal is left for the next `read` to recover.
        """
        run_id = uuid4().hex
        location = files.qualify_path(self.spark, f"{self.folder}/{JOURNALS}/{run_id}")
        remove_journal = files.make_new_folder(self.spark, location)
        try:
            yield Journal(location, to_arrow_schema(self.schema))
        except BaseException:
            files.touch(self.spark, f"{location}/{STOP}")
            raise
        self._take_in([f"{JOURNALS}/{run_id}"], replaced=[], name=run_id)
        remove_journal()

    def _take_in(
        self, paths: list[str], replaced: list[str], name: str | None = None
    ) -> None:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        journal_df = reader.parquet(*(f"{self.folder}/{path}" for path in paths))
        swap_files(
            self.spark,
            self.folder,
            journal_df.hint("rebalance").write.parquet,
            replaced,
            name,
        )
