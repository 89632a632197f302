"""Primary and foreign key checks for typed tables, since Parquet doesn't enforce constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartloom.operators.relational import union_all
from cartloom.schema import Table


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row counts in ``n_rows``."""
    has_null = reduce(or_, (col(column).isNull() for column in key_cols))
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("n_rows"))
    return key_counts.filter((col("n_rows") > 1) | has_null)


def validate_primary_key(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> None:
    """Raise ``ConstraintViolation`` unless ``key_cols`` form a unique, non-null key in ``df``."""
    if violation := find_key_violations(df, key_cols).first():
        raise ConstraintViolation(
            f"repeated or null key in {table_name}: {violation.asDict()}"
        )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null ``column`` values missing from ``parent``, with their child row counts."""
    key_counts = (
        child.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("n_rows"))
    )
    return key_counts.join(parent, column, "left_anti")


def count_orphans(child: DataFrame, parent: DataFrame, column: str) -> int:
    """Count the rows that ``nullify_orphan_keys`` would update."""
    return find_orphan_keys(child, parent, column).agg(F.sum("n_rows")).first()[0] or 0


def nullify_orphan_keys(
    child: DataFrame, parent: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Set foreign keys in ``child`` to null where they have no match in ``parent``.

    The added column ``flag_col`` marks the updated rows. Keys that were already null aren't flagged.
    """
    parent_keys = parent.select(col(column).alias("_known"))
    joined = child.join(parent_keys, col(column) == col("_known"), "left")
    is_orphan = col(column).isNotNull() & col("_known").isNull()
    return joined.withColumns({flag_col: is_orphan, column: col("_known")}).drop(
        "_known"
    )


def find_foreign_key_violations(
    dfs: Mapping[str, DataFrame], tables: Sequence[Table]
) -> DataFrame:
    """Return all orphan foreign key values in ``tables``. ``dfs`` is keyed by table name."""
    return union_all(
        find_orphan_keys(dfs[table.name], dfs[fk.parent.name], fk.column).select(
            lit(table.name).alias("child_table"),
            lit(fk.column).alias("column_name"),
            col(fk.column).cast("string").alias("missing_value"),
            lit(fk.parent.name).alias("parent_table"),
            "n_rows",
        )
        for table in tables
        for fk in table.foreign_keys
    )
