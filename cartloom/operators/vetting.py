"""File-level and record-level validation of typed CSV records before they are loaded.

Only keys, foreign keys and file names are shuffled, never the full records.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    when,
)

from cartloom.operators.integrity import nullify_orphan_keys
from cartloom.operators.relational import union_all
from cartloom.schema import Table

DUPLICATE_KEY = "duplicate_key"
ORPHAN = "orphan"

StoredRows = Callable[[Table], DataFrame]


def repair_records(
    records: DataFrame, table: Table, read_existing: StoredRows
) -> DataFrame:
    """Nullify orphan values in repairable foreign keys and flag those records as ``repaired``."""
    records = records.withColumn("repaired", lit(False))
    for fk in table.foreign_keys:
        if fk.repair:
            records = nullify_orphan_keys(
                records, read_existing(fk.parent), fk.column, "_nulled"
            )
            records = records.withColumn("repaired", col("repaired") | col("_nulled"))
    return records.drop("_nulled")


def validate_files(
    records: DataFrame, table: Table, read_existing: StoredRows
) -> DataFrame:
    """Return ``n_records``, ``n_repaired`` and the rejection ``reason`` for each file.

    Expects the output of ``repair_records``. A file is rejected if any record is invalid, references
    a missing parent, or duplicates a key in the table, the same file or a file whose name sorts
    earlier, even if that file is rejected. ``reason`` lists all violations, or is null if none apply.
    """
    error = when(isnotnull("fault"), concat_ws(" ", "fault", "fault_column"))
    results = [records.select("file_name", error.alias("reason"), "repaired")]

    def reject(violations: DataFrame, reason: Column) -> None:
        null_repaired = lit(None).alias("repaired")
        results.append(
            violations.select("file_name", reason.alias("reason"), null_repaired)
        )

    if table.key:
        reason = when(col("is_stored"), "key already stored").otherwise("repeated key")
        reject(
            _find_files_with_duplicate_keys(
                records, read_existing(table), list(table.key)
            ),
            reason,
        )
    for fk in table.foreign_keys:
        if not fk.repair:
            records_with_fk = records.filter(isnotnull(fk.column))
            orphans = records_with_fk.join(
                read_existing(fk.parent), fk.column, "left_anti"
            )
            reject(orphans, lit(f"unknown {fk.column}"))

    reasons = array_join(sort_array(collect_set("reason")), "; ")
    return (
        union_all(results)
        .groupBy("file_name")
        .agg(
            count("repaired").alias("n_records"),
            count_if("repaired").alias("n_repaired"),
            nullif(reasons, lit("")).alias("reason"),
        )
    )


def _find_files_with_duplicate_keys(
    records: DataFrame, existing: DataFrame, key: list[str]
) -> DataFrame:
    """Check incoming and existing keys for duplicates in one aggregation with a map-side combine."""
    row_id = monotonically_increasing_id().alias("row")
    incoming = records.dropna(subset=key).select(*key, "file_name", row_id)
    first = F.min(struct("file_name", "row"))
    last = F.min(struct("file_name", (-col("row")).alias("row")))
    # A key is valid in its first file only if it is new and occurs once there (first row == last row).
    first_file_conflicts = col("is_stored") | (col("first.row") != -col("last.row"))
    later_files = array_remove("files", col("first.file_name"))
    return (
        incoming.unionByName(existing.select(key), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            bool_or(isnull("row")).alias("is_stored"),
            collect_set("file_name").alias("files"),
            first.alias("first"),
            last.alias("last"),
        )
        .withColumn(
            "file_name",
            explode(when(first_file_conflicts, col("files")).otherwise(later_files)),
        )
    )


def find_rejected_records(
    records: DataFrame, table: Table, read_existing: StoredRows
) -> DataFrame:
    """Return the ``record_id`` and highest-priority ``reason`` of each rejected record.

    In priority order, the reasons are the record's own validation error, a duplicate key (already
    in the table or in a valid record with a lower id), and a missing parent.
    """
    valid_records = records.filter(isnull("fault"))
    violations = [(records.filter(isnotnull("fault")), col("fault"))]
    if key := list(table.key):
        first_records = valid_records.groupBy(*key).agg(
            F.min("record_id").alias("record_id")
        )
        new_records = first_records.join(read_existing(table), key, "left_anti")
        violations.append(
            (
                valid_records.join(new_records, "record_id", "left_anti"),
                lit(DUPLICATE_KEY),
            )
        )
    for fk in table.foreign_keys:
        if not fk.repair:
            orphans = valid_records.join(
                read_existing(fk.parent), fk.column, "left_anti"
            )
            violations.append((orphans, lit(ORPHAN)))

    rejections = union_all(
        df.select("record_id", reason.alias("reason"), lit(rank).alias("rank"))
        for rank, (df, reason) in enumerate(violations)
    )
    return rejections.groupBy("record_id").agg(min_by("reason", "rank").alias("reason"))
