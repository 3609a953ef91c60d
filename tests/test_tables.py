"""Tests for table storage: idempotent and atomic writes, upserts, and partition-level rewrites."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, when

from perilbook.sources.tables import (
    AppendTable,
    KeyedTable,
    LatestTable,
    VersionedTable,
)
from tests.comparison import collect_tuples

COLUMNS = ("key", "age", "text")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "key int, age int, text string"
    )


@pytest.fixture
def log(warehouse, rows):
    return AppendTable(warehouse.folder("log"), rows)


@pytest.fixture
def keyed(warehouse):
    return KeyedTable(
        warehouse.folder("keyed"), ["key"], expr("zeroifnull(key) div 10")
    )


@pytest.fixture
def latest(warehouse):
    return LatestTable(warehouse.folder("latest"), ["key"], col("age"), ["age"])


def inject_row_failure(rows):
    return rows.withColumn(
        "text", when(col("key") == 2, raise_error("text")).otherwise(col("text"))
    )


def test_append_is_idempotent_per_load_id(log, rows):
    assert log.read().isEmpty()
    for load_id, text in [(0, "first"), (1, "second"), (1, "retry"), (2, "third")]:
        log.append(rows((load_id, 0, text)), load_id)
    assert collect_tuples(log.read(), "text") == [("first",), ("second",), ("third",)]
    assert collect_tuples(log.read(after=0, up_to=1), "text") == [("second",)]


def test_older_loads_read_null_in_new_columns(log, rows):
    log.append(rows((1, 0, "old")), 9)
    log.append(rows((2, 0, "new")).withColumn("more", lit(7)), 10)
    assert log.last_load() == 10
    assert collect_tuples(log.read(), "key", "more") == [(1, None), (2, 7)]


def test_failed_append_is_not_visible_and_can_be_retried(log, rows):
    df = rows((1, 0, "a"), (2, 0, "b"))
    with pytest.raises(PySparkException):
        log.append(inject_row_failure(df), 0)
    assert log.read().isEmpty()
    log.append(df, 0)
    assert log.read().count() == 2


def test_replace_overwrites_data_and_schema_but_preserves_earlier_snapshot(
    warehouse, rows
):
    table = VersionedTable(warehouse.folder("table"), partition_by="age")
    table.replace(rows((1, 1, "a"), (2, 2, "b")))
    snapshot_df = table.read()
    table.replace(rows((3, 2, "c")).drop("text"))
    assert collect_tuples(table.read()) == [(3, 2)]
    assert collect_tuples(snapshot_df) == [(1, 1, "a"), (2, 2, "b")]


def test_replace_partitions_rejects_rows_outside_listed_partitions(warehouse, rows):
    table = VersionedTable(warehouse.folder("table"), partition_by="age")
    table.replace(rows((1, 1, "a"), (2, 2, "b")))
    with pytest.raises(ValueError, match="not listed"):
        table.replace_partitions(rows((3, 2, "c")), [1])
    assert table.current().number == 1


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(keyed, rows):
    keyed.upsert(rows((None, 1, "a"), (1, 1, "b"), (2, 1, "c"), (11, 1, "d")))
    initial_version = keyed.current()
    keyed.upsert(rows((None, 2, "e"), (1, None, None), (21, 2, "f")))
    expected = [
        (None, 2, "e"),
        (1, None, None),
        (2, 1, "c"),
        (11, 1, "d"),
        (21, 2, "f"),
    ]
    assert collect_tuples(keyed.read(), *COLUMNS) == expected
    assert keyed.partitions_changed(initial_version) == [0, 2]
    assert [Path(path).name for path in keyed.superseded_folders()] == ["_partition=0"]


def test_upsert_can_delete_keys_and_drop_empty_partition(keyed, rows):
    keyed.upsert(rows((1, 1, "a"), (11, 1, "b")))
    keyed.upsert(rows((11, 0, "gone")), keep=col("age") > 0)
    assert collect_tuples(keyed.read(), "key") == [(1,)]
    assert keyed.partitions() == [0]


def test_failed_upsert_leaves_table_unchanged(keyed, rows):
    keyed.upsert(rows((1, 1, "a")))
    with pytest.raises(PySparkException):
        keyed.upsert(inject_row_failure(rows((1, 2, "b"), (2, 2, "c"))))
    assert collect_tuples(keyed.read(), *COLUMNS) == [(1, 1, "a")]


def test_upsert_keeps_latest_row_per_key_and_moves_key_across_partitions(latest, rows):
    latest.upsert(rows((1, 1, "old"), (2, 5, "stays"), (2, 4, "loses")))
    latest.upsert(rows((1, 2, "loses"), (1, 3, "new"), (2, 1, "late")))
    assert collect_tuples(latest.read(), *COLUMNS) == [(1, 3, "new"), (2, 5, "stays")]
    assert latest.partitions() == [3, 5]


def test_repeated_upsert_creates_no_new_version(latest, rows):
    for _ in range(2):
        latest.upsert(rows((1, 1, "old"), (1, 2, "new")))
    assert latest.current().number == 1


def test_conflicting_write_to_same_version_fails(warehouse):
    folder = warehouse.folder("table")
    folder.write_text("_version-1", "first")
    with pytest.raises(FileExistsError):
        folder.write_text("_version-1", "second")
    assert folder.read_text("_version-1") == "first"
