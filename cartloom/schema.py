"""Marketplace table schemas: columns, types, nullability, primary keys and foreign keys.

These definitions drive all readers, loaders and checks; schemas are never inferred.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

TEXT = "string"
STATE = "char(2)"
SMALLINT = "smallint"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
MONEY = "decimal(10,2)"
DATE = "date"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. Columns are required (non-null) by default."""

    name: str
    kind: str
    required: bool = True

    @property
    def spark_type(self) -> str:
        return TEXT if self.kind == STATE else self.kind


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing the column of the same name in the parent table.

    Orphaned values are an error unless ``repair`` is true, in which case they are set to null.
    """

    column: str
    parent: Table
    repair: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    CSV files are matched to the table by the ``file_keywords`` in their names. ``generated_id``
    names a surrogate key column that is missing from the files and generated at load time.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    file_keywords: tuple[str, ...] = ()
    generated_id: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def parents(self) -> set[Table]:
        return {foreign_key.parent for foreign_key in self.foreign_keys}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", TEXT),
        Field("customer_unique_id", TEXT),
        Field("customer_zip_code_prefix", INT),
        Field("customer_city", TEXT),
        Field("customer_state", STATE),
    ),
    key=("customer_id",),
    file_keywords=("customers",),
)

GEOLOCATION = Table(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", INT),
        Field("geolocation_lat", DOUBLE),
        Field("geolocation_lng", DOUBLE),
        Field("geolocation_city", TEXT),
        Field("geolocation_state", STATE),
    ),
    file_keywords=("geolocation",),
    generated_id="geolocation_id",
)

CATEGORIES = Table(
    "categories",
    (
        Field("product_category_name", TEXT),
        Field("product_category_name_english", TEXT, required=False),
    ),
    key=("product_category_name",),
    file_keywords=("category", "categories"),
)

SELLERS = Table(
    "sellers",
    (
        Field("seller_id", TEXT),
        Field("seller_zip_code_prefix", INT),
        Field("seller_city", TEXT),
        Field("seller_state", STATE),
    ),
    key=("seller_id",),
    file_keywords=("sellers",),
)

# The source files spell two of these columns "lenght".
PRODUCTS = Table(
    "products",
    (
        Field("product_id", TEXT),
        Field("product_category_name", TEXT, required=False),
        Field("product_name_lenght", INT, required=False),
        Field("product_description_lenght", INT, required=False),
        Field("product_photos_qty", INT, required=False),
        Field("product_weight_g", DOUBLE, required=False),
        Field("product_length_cm", DOUBLE, required=False),
        Field("product_height_cm", DOUBLE, required=False),
        Field("product_width_cm", DOUBLE, required=False),
    ),
    key=("product_id",),
    foreign_keys=(ForeignKey("product_category_name", CATEGORIES, repair=True),),
    file_keywords=("products",),
)

ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", TEXT),
        Field("customer_id", TEXT),
        Field("order_status", TEXT),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME, required=False),
        Field("order_delivered_carrier_date", TIME, required=False),
        Field("order_delivered_customer_date", TIME, required=False),
        Field("order_estimated_delivery_date", DATE),
    ),
    key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", CUSTOMERS),),
    file_keywords=("orders",),
)

ITEMS = Table(
    "order_items",
    (
        Field("order_id", TEXT),
        Field("order_item_id", SMALLINT),
        Field("product_id", TEXT),
        Field("seller_id", TEXT),
        Field("shipping_limit_date", TIME),
        Field("price", MONEY),
        Field("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    foreign_keys=(
        ForeignKey("order_id", ORDERS),
        ForeignKey("product_id", PRODUCTS),
        ForeignKey("seller_id", SELLERS),
    ),
    file_keywords=("items",),
)

PAYMENTS = Table(
    "order_payments",
    (
        Field("order_id", TEXT),
        Field("payment_sequential", SMALLINT),
        Field("payment_type", TEXT),
        Field("payment_installments", SMALLINT),
        Field("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    foreign_keys=(ForeignKey("order_id", ORDERS),),
    file_keywords=("payments",),
)

REVIEWS = Table(
    "order_reviews",
    (
        Field("review_id", TEXT),
        Field("order_id", TEXT),
        Field("review_score", SMALLINT),
        Field("review_comment_title", TEXT, required=False),
        Field("review_comment_message", TEXT, required=False),
        Field("review_creation_date", DATE),
        Field("review_answer_timestamp", TIME),
    ),
    key=("order_id", "review_id"),
    foreign_keys=(ForeignKey("order_id", ORDERS),),
    file_keywords=("reviews",),
)

# In load order: each parent precedes the tables that reference it.
SOURCE_TABLES = (
    CUSTOMERS,
    GEOLOCATION,
    CATEGORIES,
    SELLERS,
    PRODUCTS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)

# CDC feed: each row is the full post-image of an order. Rows can arrive late or be duplicated.
ORDER_UPDATES = Table(
    "order_updates",
    (
        Field("update_id", BIGINT),
        Field("changed_at", TIME),
        Field("received_at", TIME),
        *ORDERS.fields,
    ),
)

MODEL_RUNS = Table(
    "model_runs",
    (
        Field("run_id", BIGINT),
        Field("model_name", TEXT),
        Field("run_timestamp", TIME),
        Field("params", TEXT, required=False),
        Field("metrics", TEXT, required=False),
    ),
    key=("run_id",),
)

# Staging table for CSV files, one row per record. ``entity`` is the source table name.
CSV_RECORDS = Table(
    "csv_records",
    (
        Field("record_id", BIGINT),
        Field("entity", TEXT),
        Field("file_name", TEXT),
        Field("header_line", TEXT),
        Field("record_text", TEXT),
    ),
    key=("record_id",),
)


def group_by_load_dependency(tables: Collection[Table]) -> list[list[Table]]:
    """Split ``tables``, in load order, into consecutive groups with no internal dependencies."""
    groups = []
    for table in SOURCE_TABLES:
        if table in tables:
            if not groups or table.parents.intersection(groups[-1]):
                groups.append([])
            groups[-1].append(table)
    return groups
