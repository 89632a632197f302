"""The staging layer: nine tables that depend on the raw tables, but not on each other."""

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from cartloom import schema
from cartloom.operators import staging
from cartloom.runtime.threads import map_concurrently
from cartloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RawReader = Callable[[schema.Table], DataFrame]

# Maps each staging table to its transform and the transform's raw input tables.
STAGING_TABLES = {
    "stg_customers": (staging.stage_customers, [schema.CUSTOMERS]),
    "stg_geolocation": (staging.stage_geolocation, [schema.GEOLOCATION]),
    "stg_categories": (staging.stage_categories, [schema.CATEGORIES]),
    "stg_sellers": (staging.stage_sellers, [schema.SELLERS]),
    "stg_products": (staging.stage_products, [schema.PRODUCTS, schema.CATEGORIES]),
    "stg_orders": (staging.stage_orders, [schema.ORDERS]),
    "stg_items": (staging.stage_items, [schema.ITEMS]),
    "stg_payments": (staging.stage_payments, [schema.PAYMENTS]),
    "stg_reviews": (staging.stage_reviews, [schema.REVIEWS]),
}


def build_staging_table(name: str, read_raw: RawReader) -> DataFrame:
    """Build the DataFrame for one staging table without writing it."""
    transform, input_tables = STAGING_TABLES[name]
    return transform(*map(read_raw, input_tables))


def build_staging(
    warehouse: Warehouse,
    read_raw: RawReader | None = None,
    names: Collection[str] = tuple(STAGING_TABLES),
) -> dict[str, DataFrame]:
    """Rebuild the named staging tables concurrently, and return the stored tables by name.

    Reads from the warehouse's raw layer unless a custom ``read_raw`` is given. If a table's build
    fails, its previous version is retained.
    """
    read_table = read_raw or (lambda table: warehouse.read(table.name))

    def rebuild_table(name: str) -> DataFrame:
        stored_df = warehouse.replace(name, build_staging_table(name, read_table))
        if log.isEnabledFor(logging.INFO):
            log.info("built %s with %d rows", name, stored_df.count())
        return stored_df

    return map_concurrently(warehouse.spark, rebuild_table, names)
