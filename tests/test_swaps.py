"""Test that file swaps are all-or-nothing and delete no data. The test files contain dummy bytes."""

from pathlib import Path

import pytest

from rentfold.sources.swaps import (
    REPLACED,
    recover_pending_swaps,
    is_committed,
    swap_files,
)
from tests.faults import read_data_files, stop_in_swap

OLD = {"a/1.parquet": b"1", "a/2 %.parquet": b"2", "b/3.parquet": b"3"}
NEW = {"a/4.parquet": b"4", "c/5.parquet": b"5"}
REPLACED_FILES = ["a/1.parquet", "a/2 %.parquet"]


def write_files(base_dir: str | Path, contents: dict[str, bytes]) -> None:
    for name, content in contents.items():
        Path(base_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(base_dir, name).write_bytes(content)


@pytest.mark.parametrize("moves", range(5))
def test_recovery_completes_swap_interrupted_after_any_move(spark, tmp_path, moves):
    table_dir = str(tmp_path / "my 100% table")
    write_files(table_dir, OLD)
    with stop_in_swap(moves):
        swap_files(
            spark,
            table_dir,
            lambda staging_dir: write_files(staging_dir, NEW),
            REPLACED_FILES,
            name="one",
        )
    assert is_committed(spark, table_dir, "one")
    for _ in range(2):
        recover_pending_swaps(spark, table_dir)
        assert read_data_files(table_dir) == {"b/3.parquet": b"3", **NEW}
    assert read_data_files(f"{table_dir}/{REPLACED}/one") == {
        name: OLD[name] for name in REPLACED_FILES
    }


def test_failed_validation_leaves_table_unchanged_and_no_staged_files(spark, tmp_path):
    def write_then_fail(staging_dir: str) -> None:
        write_files(staging_dir, NEW)
        raise ValueError("made-up difference")

    write_files(tmp_path, OLD)
    with pytest.raises(ValueError):
        swap_files(spark, str(tmp_path), write_then_fail, REPLACED_FILES, name="one")
    recover_pending_swaps(spark, str(tmp_path))
    assert not is_committed(spark, str(tmp_path), "one")
    assert read_data_files(tmp_path) == OLD and len(
        list(tmp_path.rglob("*.parquet"))
    ) == len(OLD)
