"""Test mart builds against hand-computed results, and incremental refresh from the change feed."""

import logging
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import dayofmonth

from cartloom.layers import current_orders, marts
from cartloom.layers.staging import STAGING_TABLES, build_staging_table
from cartloom.operators.facts import build_order_facts
from cartloom.operators.integrity import ConstraintViolation
from cartloom.operators.staging import stage_orders
from cartloom.plans import discover_jobs
from cartloom.plans.changes.jobs import refresh_marts, upsert_orders
from cartloom.plans.marts.jobs import build_marts, fact_daily_orders, fact_orders
from cartloom.schema import ORDER_UPDATES, ORDERS
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import Warehouse
from tests.support import assert_same_rows, rows_to_dicts, write_exports

MARTS = (marts.FACT_ORDERS, marts.FACT_DAILY_ORDERS, marts.DIM_DATE)

SHOP_ROWS_BY_TABLE = {
    "shop_orders": rows_to_dicts(
        "order_id order_status order_purchase_timestamp order_delivered_customer_date"
        " order_estimated_delivery_date",
        ("a", "delivered", "2016-12-30 23:59", "2016-12-31 00:01", "2017-01-05"),
        ("b", "created", "2016-12-30 08:00", None, "2017-01-05"),
        ("c", "canceled", "2016-12-30 09:00", "2017-01-08 12:00", "2017-01-05"),
        ("d", "unavailable", "2017-01-01 10:00", None, "2017-01-09"),
    ),
    "order_items": rows_to_dicts(
        "order_id order_item_id price freight_value",
        ("a", 1, "10", "1.5"),
        ("a", 2, "20", "2.5"),
        ("c", 1, "100", "5"),
        ("late", 1, "7", "0"),
    ),
    "order_payments": rows_to_dicts(
        "order_id payment_sequential payment_type payment_installments payment_value",
        ("a", 1, "credit_card", 3, "30"),
        ("a", 2, "voucher", 1, "4"),
        ("c", 2, "boleto", 1, "105"),
        ("d", 1, "boleto", 1, "9"),
    ),
    "order_reviews": rows_to_dicts(
        "order_id review_id review_score review_comment_title review_comment_message",
        ("a", "r1", 5, None, "ok"),
        ("a", "r2", 4, None, None),
        ("a", "r3", 4, None, ""),
        ("c", "r4", 1, "title", None),
    ),
    "order_updates": rows_to_dicts(
        "update_id order_id order_status order_purchase_timestamp",
        (1, "d", "shipped", "2016-12-30 10:00"),
        (2, "late", "created", "2016-12-28 10:00"),
    ),
}


@pytest.fixture
def shop_dir(tmp_path):
    return write_exports(tmp_path / "shop", **SHOP_ROWS_BY_TABLE)


def test_build_marts_matches_expected_rows_and_is_idempotent(
    spark, shop_dir, warehouse
):
    build_marts(spark, shop_dir, warehouse.root)
    order_rows, daily_rows, date_rows = (
        sorted(warehouse.read(name).collect()) for name in MARTS
    )
    assert [row[9:] for row in order_rows] == [
        (1, -5, 2, 30, 4, 34, 34, 3, "credit_card", Decimal("4.33"), True),
        (None, None, 0, 0, 0, 0, None, None, None, None, None),
        (9, 3, 1, 100, 5, 105, 105, 1, None, 1, False),
        (None, None, 0, 0, 0, 0, 9, 1, "boleto", None, None),
    ]
    assert daily_rows == [
        (date(2016, 12, 30), 2, 34, 30, 4, 17.0, 2, 2.665, 2, 1),
        (date(2017, 1, 1), 0, None, None, None, None, None, None, 0, 0),
    ]
    assert date_rows == [
        (date(2016, 12, 30), 2016, 12, 30, 5, "Fri", "December ", 52, False),
        (date(2016, 12, 31), 2016, 12, 31, 6, "Sat", "December ", 52, True),
        (date(2017, 1, 1), 2017, 1, 1, 7, "Sun", "January  ", 52, True),
    ]

    build_marts(spark, shop_dir, warehouse.root)
    assert [sorted(warehouse.read(name).collect()) for name in MARTS] == [
        order_rows,
        daily_rows,
        date_rows,
    ]


def write_exports_with_review_scores(output_dir, scores):
    reviews = [
        {"review_id": str(i), "review_score": score} for i, score in enumerate(scores)
    ]
    return write_exports(output_dir, shop_orders=[{}], order_reviews=reviews)


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([4] * 7 + [5], "4.13"),
        ([1] * 199 + [2], "1.01"),
        ([1] * 200 + [2], "1.00"),
        ([-1] * 7 + [0], "-0.88"),
    ],
)
def test_mean_score_rounds_exact_halves_away_from_zero(spark, tmp_path, scores, mean):
    facts_df = fact_orders(spark, write_exports_with_review_scores(tmp_path, scores))
    assert facts_df.first().review_score_avg == Decimal(mean)


def test_failed_build_preserves_existing_mart(spark, shop_dir, warehouse, tmp_path):
    original_rows = fact_orders(spark, shop_dir, warehouse.root).collect()
    with pytest.raises(ConstraintViolation):
        fact_orders(
            spark,
            write_exports(tmp_path / "twice", shop_orders=[{}, {}]),
            warehouse.root,
        )
    overflow_dir = write_exports_with_review_scores(tmp_path / "absurd", [-32768])
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        fact_orders(spark, overflow_dir, warehouse.root)
    assert_same_rows(warehouse.read(marts.FACT_ORDERS).collect(), original_rows)
    assert fact_daily_orders(spark, overflow_dir).first().avg_review_score == -32768


def test_refresh_applies_order_date_changes_after_failed_run(
    spark, shop_dir, warehouse, monkeypatch
):
    def fail_upsert(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Warehouse, "upsert", fail_upsert)
        refresh_marts(spark, shop_dir, warehouse.root)
    for _ in range(2):
        daily_rows = sorted(refresh_marts(spark, shop_dir, warehouse.root).collect())
        assert [(row.order_date.day, *row[1:3]) for row in daily_rows] == [
            (28, 1, 7),
            (30, 3, 34),
        ]
        assert sorted(row.day for row in warehouse.read(marts.DIM_DATE).collect()) == [
            28,
            29,
            30,
        ]


def test_repeated_refresh_still_flags_previous_order_date(spark, warehouse, tmp_path):
    columns = "order_id order_purchase_timestamp"
    orders = rows_to_dicts(
        columns, ("a", "2024-01-01"), ("b", "2024-01-01"), ("c", "2024-01-02")
    )
    updates = rows_to_dicts(columns, ("b", "2024-01-05"))
    data_dir = write_exports(
        tmp_path / "exports", shop_orders=orders, order_updates=updates
    )
    first, second = (
        sorted(refresh_marts(spark, data_dir, warehouse.root).collect()) for _ in "12"
    )
    assert first == second and [row.refreshed for row in second] == [True, False, True]


def test_builds_log_row_counts_and_warn_on_unknown_categories(spark, tmp_path, caplog):
    data_dir = write_exports(
        tmp_path, shop_orders=[{}], products=[{"product_category_name": "x"}]
    )
    with caplog.at_level(logging.INFO, "cartloom"):
        for job in ("build_staging", "build_marts"):
            discover_jobs()[job](spark, data_dir)
    single_row_tables = ("stg_orders", "stg_products", *MARTS)
    for name in (*STAGING_TABLES, *MARTS):
        assert (
            f"built {name} with {int(name in single_row_tables)} rows"
            in caplog.messages
        )
    (warning,) = (
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert "1" in warning and "categor" in warning


def test_out_of_order_change_batches_match_full_rebuild(
    spark, awkward_dir, warehouse, tmp_path
):
    read_table = partial(read_export, spark, awkward_dir)
    orders_df, *child_dfs = (
        build_staging_table(name, read_table) for name in marts.MART_INPUTS
    )
    current_orders.store_orders_snapshot(warehouse, read_table(ORDERS))
    marts.store_marts(warehouse, build_order_facts(orders_df, *child_dfs))
    is_recent = dayofmonth("changed_at") > 2
    for batch_df in (
        read_table(ORDER_UPDATES).filter(is_recent),
        read_table(ORDER_UPDATES).filter(~is_recent),
    ):
        changed_df = current_orders.merge_changes(warehouse, batch_df)
        marts.refresh_marts(warehouse, stage_orders(changed_df), *child_dfs)

    rebuilt_warehouse = Warehouse(spark, tmp_path / "rebuilt")
    merged_df = upsert_orders(spark, awkward_dir, rebuilt_warehouse.root)
    marts.store_marts(
        rebuilt_warehouse, build_order_facts(stage_orders(merged_df), *child_dfs)
    )
    files_before_replay = warehouse.read(current_orders.CURRENT_ORDERS).inputFiles()
    current_orders.merge_changes(warehouse, read_table(ORDER_UPDATES))
    assert sorted(warehouse.read(current_orders.CURRENT_ORDERS).inputFiles()) == sorted(
        files_before_replay
    )
    for table in (current_orders.CURRENT_ORDERS, *MARTS):
        assert_same_rows(
            warehouse.read(table).collect(), rebuilt_warehouse.read(table).collect()
        )
