"""A commit protocol for replacing files in a plain Parquet directory with staged, validated files.

New files are staged under `_swaps`, which is hidden from readers. The swap commits when a manifest of
file moves is placed in `_swaps/pending`. The moves are applied immediately or, after an interruption,
by the next job to open the directory. This ensures that readers get exactly the files that were
validated, no row is written twice, and all other files are left untouched.

Data files are never deleted. Replaced files are archived per swap in `_swaps/replaced`, from which
they can be restored. No job reads them again. Only one writer at a time is supported.
"""

import json
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import SparkSession

from rentfold.sources import files

DRAFTS, PENDING, DONE, REPLACED = (
    f"_swaps/{part}" for part in ("drafts", "pending", "done", "replaced")
)


def swap_files(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], None],
    replaced_files: Iterable[str] = (),
    name: str | None = None,
    marks: Iterable[str] = (),
) -> None:
    """Call `write_fn` with a staging path, then replace `replaced_files` with the files it wrote.

    Paths are relative to `folder`, and new files keep their subdirectories. `marks` lists empty marker
    files to commit with them. If `write_fn` raises, for example on a validation failure, the table is
    unchanged. Pass a `name` to check the swap's status later with `is_committed`.
    """
    name = name or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
    staging_dir = f"{DRAFTS}/{uuid4().hex}"
    remove_staging_dir = files.make_new_folder(spark, f"{folder}/{staging_dir}")
    try:
        write_fn(f"{folder}/{staging_dir}/new")
        added_files = list(files.sizes(spark, f"{folder}/{staging_dir}/new"))
        for marker in marks:
            files.touch(spark, f"{folder}/{staging_dir}/new/{marker}")
            added_files.append(marker)
        # Order moves by subdirectory to minimize how many partially updated ones a reader can see.
        moves = [
            (dirname(path), 0, path, f"{REPLACED}/{name}/{path}")
            for path in replaced_files
        ]
        moves += [
            (dirname(path), 1, f"{staging_dir}/new/{path}", path)
            for path in added_files
        ]
        files.write_lines(
            spark,
            f"{folder}/{staging_dir}/plan",
            (json.dumps(move[2:]) for move in sorted(moves)),
        )
    except BaseException:
        remove_staging_dir()
        raise
    files.move_all(spark, folder, [(f"{staging_dir}/plan", f"{PENDING}/{name}")])
    _apply_swap(spark, folder, name)
    remove_staging_dir()


def recover_pending_swaps(spark: SparkSession, folder: str) -> None:
    """Complete any swaps left pending by an interrupted job. Call this before reading or writing `folder`."""
    for name in sorted(files.sizes(spark, f"{folder}/{PENDING}")):
        _apply_swap(spark, folder, name)


def is_committed(spark: SparkSession, folder: str, name: str) -> bool:
    return any(
        files.exists(spark, f"{folder}/{state}/{name}") for state in (PENDING, DONE)
    )


def _apply_swap(spark: SparkSession, folder: str, name: str) -> None:
    moves = map(json.loads, files.read_lines(spark, f"{folder}/{PENDING}/{name}"))
    files.move_all(spark, folder, [*moves, (f"{PENDING}/{name}", f"{DONE}/{name}")])
