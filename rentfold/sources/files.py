"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers resolve it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file under `folder`, keyed by relative path."""
    file_system, root = _resolve_hadoop_path(spark, folder)

    def walk(path, prefix: str) -> Iterator[tuple[str, int]]:
        for status in file_system.listStatus(path):
            name = (entry := status.getPath()).getName()
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from walk(entry, f"{prefix}{name}/")
            else:
                yield prefix + name, status.getLen()

    return dict(walk(root, "")) if file_system.exists(root) else {}


def iter_glob_batches(
    spark: SparkSession, pattern: str, most_files: int
) -> Iterator[list[str]]:
    """Split the files under `pattern` into batches of glob patterns, each covering up to `most_files` files.

    File counts come from the file system, so a folder is only listed when it has to be split. A folder
    without subfolders can only be listed in full, so it is never split, even if it exceeds the limit.
    """
    file_system, root = _resolve_hadoop_path(spark, pattern)

    def split_large_folders(statuses) -> Iterator[tuple[str, int]]:
        for status in statuses:
            path = status.getPath()
            summary = file_system.getContentSummary(path)
            if summary.getFileCount() > most_files and summary.getDirectoryCount() > 1:
                entries = file_system.listStatus(path)
                yield from split_large_folders(
                    entry
                    for entry in entries
                    if not is_hidden(entry.getPath().getName())
                )
            else:
                yield re.sub(
                    r"[\\*?{}\[\]]", r"\\\g<0>", path.toString()
                ), summary.getFileCount()

    batch, batch_file_count = [], 0
    for location, file_count in split_large_folders(file_system.globStatus(root) or []):
        if batch_file_count and batch_file_count + file_count > most_files:
            yield batch
            batch, batch_file_count = [], 0
        batch.append(location)
        batch_file_count += file_count
    yield batch or [pattern]


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )


def select_files_to_compact(file_sizes: Mapping[str, int]) -> list[str]:
    """Select files to compact, excluding the largest while it exceeds all smaller files combined.

    This limits write amplification: a row is rewritten only when its file doubles in size.
    The two smallest files are always selected.
    """
    candidates = sorted(file_sizes, key=file_sizes.get)
    while len(candidates) > 2 and file_sizes[candidates[-1]] > sum(
        map(file_sizes.get, candidates[:-1])
    ):
        candidates.pop()
    return candidates


def source_file_name() -> Column:
    """Return the name of each row's source file. Filtering on it prunes other files from the scan."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def list_input_files_by_folder(table: DataFrame) -> dict[str, list[str]]:
    """Return the table's input file names, grouped by parent folder name."""
    files_by_folder = {}
    for location in sorted(table.inputFiles()):
        _, folder, name = unquote(location).rsplit("/", 2)
        files_by_folder.setdefault(folder, []).append(name)
    return files_by_folder


def move_all(
    spark: SparkSession, folder: str, moves: Iterable[tuple[str, str]]
) -> None:
    """Apply (source, target) moves relative to `folder` in order, skipping sources that no longer exist."""
    file_system, root = _resolve_hadoop_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    base = root.toString()
    created_folders = {""}
    for old_path, new_path in moves:
        source = path_class(f"{base}/{old_path}")
        target = path_class(f"{base}/{new_path}")
        if not file_system.exists(source):
            continue
        if (parent := new_path.rpartition("/")[0]) not in created_folders:
            file_system.mkdirs(target.getParent())
            created_folders.add(parent)
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"could not move {old_path} to {new_path} in {folder}")


def write_lines(spark: SparkSession, location: str, lines: Iterable[str]) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write("\n".join(lines).encode())
    finally:
        stream.close()


def read_lines(spark: SparkSession, location: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return [line.decode() for line in stream.readAllBytes().splitlines()]
    finally:
        stream.close()


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, True).close()


def make_new_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Create a folder that must not already exist, and return a callback that deletes it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return lambda: file_system.delete(path, True)


def make_temporary_folder(spark: SparkSession, location: str) -> Callable[[], None]:
    """Like `make_new_folder`, but also mark the folder for deletion when the application exits."""
    cleanup = make_new_folder(spark, location)
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)
    return cleanup


@contextmanager
def temporary_folder(spark: SparkSession, location: str) -> Iterator[None]:
    """Create a new folder and delete it when the context exits."""
    cleanup = make_temporary_folder(spark, location)
    try:
        yield
    finally:
        cleanup()
