"""Tests for KeyedTable: an upsert replaces all rows for a key and rewrites only the affected files."""

import pytest
from pyspark.sql.functions import col

from rentfold.schemas import GEOCODE_LOOKUP_SCHEMA
from rentfold.sources.keyed import KeyedTable
from tests.compare import assert_same_rows
from tests.faults import read_data_files, stop_in_swap
from tests.rows import make_df


def candidates(address: str, count: int = 1, degrees: float = 1.0) -> list[tuple]:
    return [(address, rank, degrees, degrees) for rank in range(count)]


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark,
        str(tmp_path / "my 100% lookup"),
        GEOCODE_LOOKUP_SCHEMA,
        ["address"],
        small_files=3,
    )


def upsert(table: KeyedTable, rows: list[tuple]) -> dict[str, bytes]:
    table.upsert(make_df(table.spark, rows, GEOCODE_LOOKUP_SCHEMA))
    return read_data_files(table.folder)


def test_upsert_rewrites_only_files_with_changed_keys(table):
    files_v1 = upsert(table, candidates("a", 2))
    files_v2 = upsert(table, [*candidates("b", 3), *candidates("c") * 2])
    assert files_v1.items() < files_v2.items() and upsert(table, []) == files_v2

    files_v3 = upsert(table, [*candidates("b", degrees=2.0), *candidates("d")])
    assert files_v3.items() & files_v2.items() == files_v1.items()
    expected = [
        *candidates("a", 2),
        *candidates("b", degrees=2.0),
        *candidates("c") * 2,
        *candidates("d"),
    ]
    assert_same_rows(table.read(), expected)


def test_table_is_seeded_once_and_preserves_hot_key_duplicates(spark, table):
    for rows in ([*candidates("hot") * 3000, *candidates("a")], candidates("ignored")):
        table.start_with(make_df(spark, rows, GEOCODE_LOOKUP_SCHEMA))
    upsert(table, candidates("a", 2))
    assert dict(table.read().groupBy("address").count().collect()) == {
        "hot": 3000,
        "a": 2,
    }
    upsert(table, candidates("hot"))
    assert_same_rows(table.read(), [*candidates("hot"), *candidates("a", 2)])


def test_upsert_compacts_small_files(table):
    assert [len(upsert(table, candidates(address))) for address in "abcde"] == [
        1,
        2,
        3,
        4,
        1,
    ]
    assert_same_rows(table.read(), [candidates(address)[0] for address in "abcde"])


def test_interrupted_upsert_is_completed_on_next_read(table):
    upsert(table, [*candidates("a"), *candidates("b")])
    with stop_in_swap(after_moves=1):
        upsert(table, candidates("a", degrees=2.0))
    assert_same_rows(table.read(), [*candidates("a", degrees=2.0), *candidates("b")])


def test_write_with_missing_row_raises_and_leaves_table_unchanged(table, monkeypatch):
    files_before = upsert(table, [*candidates("a"), *candidates("b")])
    original_write = KeyedTable._write
    write_without_b = lambda self, df, *args: original_write(
        self, df.filter(col("address") != "b"), *args
    )
    monkeypatch.setattr(KeyedTable, "_write", write_without_b)
    with pytest.raises(RuntimeError, match="unchanged"):
        upsert(table, candidates("a", degrees=2.0))
    assert read_data_files(table.folder) == files_before
