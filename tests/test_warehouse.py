from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from cartloom.operators.integrity import ConstraintViolation
from cartloom.sources.warehouse import TableNotFoundError, Warehouse

DDL = "id int, day date, note string"
JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))
ROWS = [(1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, MARCH, None)]


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), DDL)


def content(warehouse, table="notes"):
    return sorted(map(tuple, warehouse.read(table).collect()))


def test_create_is_a_noop_for_an_existing_table(warehouse, notes):
    warehouse.create("notes", DDL)
    assert warehouse.read("notes").dtypes == notes().dtypes
    warehouse.append("notes", notes(*ROWS))
    warehouse.create("notes", "other string")
    assert content(warehouse) == ROWS


def test_unknown_table_raises(warehouse, notes):
    with pytest.raises(TableNotFoundError):
        warehouse.append("notes", notes())
    with pytest.raises(TableNotFoundError):
        warehouse.truncate("notes")
    assert not warehouse.exists("notes")


def test_append_resolves_columns_by_name_and_replaces_rows_with_the_same_label(
    warehouse, notes
):
    warehouse.create("notes", DDL)
    warehouse.append("notes", notes(ROWS[0]).select("note", "id", "day", lit(0)))
    warehouse.append("notes", notes(ROWS[1]), label="second")
    warehouse.append("notes", notes(*ROWS[1:]), label="second")
    assert content(warehouse) == ROWS
    assert warehouse.has_label("notes", "second") and not warehouse.has_label(
        "notes", "third"
    )


@pytest.mark.parametrize("bad_id", [1, None])
def test_primary_key_violation_preserves_the_previous_version(warehouse, notes, bad_id):
    warehouse.replace("notes", notes(*ROWS), ["id"])
    with pytest.raises(ConstraintViolation):
        warehouse.replace("notes", notes(ROWS[0], (bad_id, MARCH, "c")), ["id"])
    assert content(warehouse) == ROWS
    assert len(warehouse.unused_folders("notes")) == 1


def test_failed_write_preserves_the_previous_version(warehouse, notes):
    warehouse.replace("notes", notes(*ROWS))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "notes", notes(*ROWS).filter(assert_true(col("id") < 3).isNull())
        )
    assert content(warehouse) == ROWS


def test_reader_snapshot_is_isolated_from_later_writes(warehouse, notes):
    snapshot_df = warehouse.replace("notes", notes(*ROWS))
    warehouse.replace("notes", warehouse.read("notes").filter("id = 1"))
    assert (snapshot_df.count(), content(warehouse)) == (3, ROWS[:1])
    warehouse.truncate("notes")
    assert (warehouse.read("notes").dtypes, content(warehouse)) == (
        snapshot_df.dtypes,
        [],
    )


def test_upsert_rewrites_only_affected_month_partitions(warehouse, notes):
    warehouse.replace("notes", notes(*ROWS), ["id"], by_month="day")
    february_files = warehouse.read("notes", ["2024-02-01"]).inputFiles()
    changes_df = notes((1, MARCH, "moved"), (3, MARCH, "gone"), (4, MARCH, None))
    warehouse.upsert("notes", changes_df, ["id"], delete_if=col("note") == "gone")
    assert content(warehouse) == [(1, MARCH, "moved"), ROWS[1], (4, MARCH, None)]
    assert (
        warehouse.read("notes", ["2024-01-01", "2024-02-01"]).inputFiles()
        == february_files
    )


def test_upsert_rejects_duplicate_keys(warehouse, notes):
    warehouse.replace("notes", notes(*ROWS), ["id"], by_month="day")
    with pytest.raises(ConstraintViolation):
        warehouse.upsert("notes", notes((7, JANUARY, "a"), (7, MARCH, "b")), ["id"])
    assert content(warehouse) == ROWS


def test_upsert_handles_the_null_date_partition(warehouse, notes):
    warehouse.replace("notes", notes((1, None, "a"), (2, None, "b")), by_month="day")
    warehouse.upsert("notes", notes((1, None, "changed")), ["id"])
    assert content(warehouse) == [(1, None, "changed"), (2, None, "b")]


def test_read_around_prunes_partitions_outside_the_date_range(warehouse, notes):
    warehouse.replace("notes", notes(*ROWS), by_month="day")
    pruned_df = warehouse.read_around(
        "notes", notes(ROWS[1]).select("day"), days_before=15
    )
    assert sorted(row.id for row in pruned_df.collect()) == [1, 2]


@pytest.mark.parametrize("by_month", [None, "day"])
def test_labeled_append_is_idempotent_after_compaction(warehouse, notes, by_month):
    warehouse.create("notes", DDL, by_month)
    rows = [(i, MARCH, "a") for i in range(3)]
    for row in rows:
        warehouse.append("notes", notes(row), label=f"batch {row[0]}")
    warehouse.compact("notes")
    warehouse.append("notes", notes(rows[-1]), label="batch 2")
    assert content(warehouse) == rows
    assert len(warehouse.read("notes").inputFiles()) == 1


def test_warehouse_can_be_moved_and_queried(spark, warehouse, notes, tmp_path):
    warehouse.replace("notes", notes(*ROWS), by_month="day")
    Warehouse(spark, Path(warehouse.root).rename(tmp_path / "new place")).create_views()
    assert spark.sql("SELECT sum(id) FROM notes").first()[0] == 6
