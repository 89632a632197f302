"""Jobs that load the CSV files contained in the ``csv_records`` export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartloom.layers import marts
from cartloom.layers.audit import audit_layers
from cartloom.layers.build import build_warehouse
from cartloom.layers.raw import RawLayer
from cartloom.runtime.scratch import new_scratch_path
from cartloom.schema import (
    CATEGORIES,
    CSV_RECORDS,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    SOURCE_TABLES,
    Table,
)
from cartloom.sources.csv_records import CsvRecords
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import Warehouse

_EXPORTED_POINTS = "exported points"


def load_all_raw(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the records as CSV files, load that directory and report each file's load status."""
    csv_dir = _read_csv_records(spark, data_dir).write_folder(new_scratch_path(spark))
    return RawLayer(Warehouse(spark, target)).load(csv_dir, strict=strict).report


def csv_to_marts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the full warehouse from CSV files and return the stored daily facts."""
    warehouse = Warehouse(spark, target)
    build_warehouse(
        warehouse,
        _read_csv_records(spark, data_dir).write_folder(new_scratch_path(spark)),
    )
    return warehouse.read(marts.FACT_DAILY_ORDERS)


def audit_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile row counts and monetary totals between successive layers, starting at the files.

    If ``target`` has no completed build, the warehouse is built first.
    """
    source = _read_csv_records(spark, data_dir)
    warehouse = Warehouse(spark, target)
    if not warehouse.exists(marts.FACT_ORDERS):
        build_warehouse(warehouse, source)
    return audit_layers(warehouse, source)


def reload_and_reconcile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Truncate and reload the raw tables, then reconcile their row counts with the source.

    If ``target`` has no previous load, an initial load runs first.
    """
    source = _read_csv_records(spark, data_dir)
    raw_layer = RawLayer(Warehouse(spark, target))
    if all(raw_layer.read(table).isEmpty() for table in SOURCE_TABLES):
        raw_layer.load(source)
    raw_layer.truncate()
    raw_layer.load(source)
    return raw_layer.reconcile(source)


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_after: Table = PRODUCTS,
) -> DataFrame:
    """Run a partial load, resume it from persisted state only and return row counts per run."""
    source = _read_csv_records(spark, data_dir)
    load_id = f"{data_dir}/{CSV_RECORDS.name}"
    first_run = RawLayer(Warehouse(spark, target))
    start_counts = first_run.row_counts("at_start")
    first_run.load(
        source, SOURCE_TABLES[: SOURCE_TABLES.index(stop_after) + 1], load_id
    )

    second_run = RawLayer(Warehouse(spark, first_run.warehouse.root))
    restart_counts = second_run.row_counts("at_restart")
    second_run.load(source, load_id=load_id)
    counts = start_counts.join(restart_counts, "entity").join(
        second_run.row_counts(), "entity"
    )
    return counts.select(
        "entity",
        (col("at_restart") - col("at_start")).alias("rows_first_run"),
        (col("n_rows") - col("at_restart")).alias("rows_second_run"),
        "n_rows",
    )


def load_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the valid records and return the quarantined ones with their rejection reason."""
    return RawLayer(Warehouse(spark, target)).load_with_quarantine(
        _read_csv_records(spark, data_dir)
    )


def load_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the customer files to the exported customers and return the new rows."""
    return _append_files(spark, data_dir, target, CUSTOMERS)


def load_sellers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the seller files to the exported sellers and return the new rows."""
    return _append_files(spark, data_dir, target, SELLERS)


def load_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the order files after loading customers and return the new orders."""
    return _append_files(spark, data_dir, target, CUSTOMERS, ORDERS)


def load_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the order line files after loading their parent tables and return the new lines."""
    return _append_files(
        spark, data_dir, target, CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS
    )


def load_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the payment files after loading customers and orders, and return the new payments."""
    return _append_files(spark, data_dir, target, CUSTOMERS, ORDERS, PAYMENTS)


def load_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the review files after loading customers and orders, and return the new reviews."""
    return _append_files(spark, data_dir, target, CUSTOMERS, ORDERS, REVIEWS)


def load_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the category name translation files and return the new rows."""
    result = RawLayer(Warehouse(spark, target)).load(
        _read_csv_records(spark, data_dir), [CATEGORIES]
    )
    return result.appended[CATEGORIES].drop("repaired")


def load_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the product files and return the new rows, flagging categories set to null."""
    raw_layer = _seed_raw_layer(spark, data_dir, target, CATEGORIES, PRODUCTS)
    result = raw_layer.load(_read_csv_records(spark, data_dir), [PRODUCTS])
    return result.appended[PRODUCTS].withColumnRenamed("repaired", "category_nulled")


def load_geolocation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the geolocation files to the exported points and return all points with their IDs."""
    raw_layer = RawLayer(Warehouse(spark, target))
    point_id = col(GEOLOCATION.generated_id)
    if not raw_layer.warehouse.has_label(GEOLOCATION.name, _EXPORTED_POINTS):
        raw_layer.adopt(
            {GEOLOCATION: read_export(spark, data_dir, GEOLOCATION)}, _EXPORTED_POINTS
        )
    raw_layer.load(_read_csv_records(spark, data_dir), [GEOLOCATION])
    first_id, last_id = raw_layer.adopted_ids(GEOLOCATION, _EXPORTED_POINTS)
    return raw_layer.read(GEOLOCATION).withColumn(
        "appended", ~point_id.between(first_id, last_id)
    )


def _read_csv_records(spark: SparkSession, data_dir: str) -> CsvRecords:
    return CsvRecords(read_export(spark, data_dir, CSV_RECORDS))


def _seed_raw_layer(
    spark: SparkSession, data_dir: str, target: str | None, *tables: Table
) -> RawLayer:
    """Return the raw layer at ``target``, seeding any empty ``tables`` from their exports."""
    raw_layer = RawLayer(Warehouse(spark, target))
    empty_tables = [table for table in tables if raw_layer.read(table).isEmpty()]
    raw_layer.adopt(
        {table: read_export(spark, data_dir, table) for table in empty_tables}
    )
    return raw_layer


def _append_files(
    spark: SparkSession, data_dir: str, target: str | None, *tables: Table
) -> DataFrame:
    """Seed ``tables`` if empty, append their CSV files and return the last table's new rows."""
    raw_layer = _seed_raw_layer(spark, data_dir, target, *tables)
    return (
        raw_layer.load(_read_csv_records(spark, data_dir), tables)
        .appended[tables[-1]]
        .drop("repaired")
    )
