"""Tests for streaming query restarts, micro-batch replay and late-arriving data."""

from datetime import date
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartloom import schema
from cartloom.plans import get_reference_sql
from cartloom.plans.streams import jobs
from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.scratch import new_scratch_path
from cartloom.sources.exports import read_export
from cartloom.sources.warehouse import MicroBatch, Warehouse
from cartloom.streaming import orders, reviews
from cartloom.streaming.ingest import STREAM_QUARANTINE
from cartloom.streaming.lookups import StaticLookup
from cartloom.streaming.plumbing import run_available_now, inbox_path, read_inbox
from tests.csv_model import read_records
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_dataframe,
    rows_to_dicts,
    run_reference_query,
    write_exports,
)


@pytest.fixture
def deliver(warehouse):
    """Write rows to inboxes, run a stream from its checkpoint, and return the sorted output."""

    def write_and_run(stream, output_table, rows_by_table):
        sources = [read_inbox(warehouse, table) for table in rows_by_table]
        for table, rows in rows_by_table.items():
            path = Path(inbox_path(warehouse, table)) / f"{uuid4().hex}.parquet"
            pq.write_table(create_arrow_table(table, rows), path)
        run_available_now(warehouse, stream(warehouse, *sources))
        return sorted(warehouse.read(output_table).collect())

    return write_and_run


def test_late_order_updates_sales_for_its_purchase_date(spark, deliver):
    items_df = create_dataframe(
        spark, schema.ITEMS, [{"order_id": "late", "price": "7"}]
    )
    send = partial(
        deliver, partial(orders.daily_sales, items=items_df), orders.DAILY_SALES
    )
    columns = "order_id order_status order_purchase_timestamp"
    initial = rows_to_dicts(
        columns, ("a", "canceled", "2020-01-01"), ("b", "created", "2024-01-01")
    )
    recent_sales = (date(2024, 1, 1), 1, 0, 0, 0)
    assert send({schema.ORDERS: initial}) == [
        (date(2020, 1, 1), 0, 1, None, None),
        recent_sales,
    ]
    late = rows_to_dicts(columns, ("late", "shipped", "2020-01-01"))
    assert send({schema.ORDERS: late}) == [(date(2020, 1, 1), 1, 1, 1, 7), recent_sales]


def test_late_and_duplicate_updates_preserve_the_latest_state(deliver):
    send = partial(deliver, orders.order_states, orders.ORDER_STATES)
    newer, older = rows_to_dicts(
        "update_id order_status changed_at",
        (1, "shipped", "2024-03-01"),
        (2, "created", "2023-01-01"),
    )
    send({schema.ORDER_UPDATES: [newer]})
    (state,) = send({schema.ORDER_UPDATES: [older, newer, older]})
    assert (state.order_status, state.n_updates, state.n_late_updates) == (
        "shipped",
        2,
        1,
    )


def test_late_reviews_raise_and_retract_alerts_across_a_month_boundary(spark, deliver):
    same_seller_items_df = create_dataframe(
        spark, schema.ITEMS, [{}, {"order_item_id": 2}]
    )
    stream = partial(reviews.seller_alerts, items=same_seller_items_df)

    def send_and_get_alert_days(*rows):
        rows_by_table = {
            schema.REVIEWS: rows_to_dicts(
                "review_id review_score review_answer_timestamp", *rows
            )
        }
        alerts = deliver(stream, reviews.SELLER_ALERTS, rows_by_table)
        return [alert.window_start.day for alert in alerts]

    assert send_and_get_alert_days(("a", 1, "2024-02-03")) == []
    assert send_and_get_alert_days(("b", 2, "2024-01-31 23:59:59")) == [28, 29, 30, 31]
    assert send_and_get_alert_days(("c", 5, "2024-01-29"), ("d", 3, "2024-01-29")) == [
        30,
        31,
    ]
    assert send_and_get_alert_days(("e", 5, "2024-02-20")) == [30, 31]
    assert send_and_get_alert_days(("f", 5, "2024-02-05"), ("g", 4, "2024-02-05")) == []


@pytest.fixture
def fail_after_storing(monkeypatch):
    """Fail the first batch after it commits to a given table, so a restart replays the batch."""

    def inject_failure(table):
        create_text = FileSystem.create_text

        def commit_then_fail(fs, path, text):
            create_text(fs, path, text)
            if path.endswith(f"/{table}/versions/{2:010d}.json"):
                raise OSError("lost")

        monkeypatch.setattr(FileSystem, "create_text", commit_then_fail)

    return inject_failure


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_daily_sales, orders.DAILY_SALES),
        (jobs.stream_order_state, orders.ORDER_STATES),
        (jobs.stream_review_scores, reviews.DAILY_REVIEW_SCORES),
        (jobs.stream_seller_review_alerts, reviews.SELLER_ALERTS),
        (jobs.stream_orders_with_reviews, f"{reviews.REVIEWED_ORDERS}_seen_orders"),
    ],
)
def test_batch_replay_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, warehouse, fail_after_storing, job, table
):
    fail_after_storing(table)
    with pytest.raises(StreamingQueryException, match="lost"):
        job(spark, awkward_dir, warehouse.root)
    result_df = job(spark, awkward_dir, warehouse.root)
    assert_same_rows(
        result_df.collect(), run_reference_query(get_reference_sql(job), awkward_dir)
    )


def test_batch_replay_ingests_each_record_exactly_once(
    spark, awkward_dir, warehouse, fail_after_storing
):
    fail_after_storing(STREAM_QUARANTINE)
    with pytest.raises(StreamingQueryException, match="lost"):
        jobs.stream_csv_ingest(spark, awkward_dir, warehouse.root)
    report = jobs.stream_csv_ingest(spark, awkward_dir, warehouse.root).collect()
    assert sum(sum(row[2:]) for row in report) == len(read_records(awkward_dir))


def test_append_batch_bounds_folder_count_and_manifest_size(spark, warehouse):
    warehouse.create("counts", "key bigint, n bigint", newest_per=["key", "n"])
    for batch_id in [*range(18), 17]:
        batch_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id % 3 AS key", "id AS n"
        )
        warehouse.append_batch("counts", batch_df, MicroBatch("stream", batch_id))
    reloaded_df = Warehouse(spark, warehouse.root).read("counts")
    assert sorted(reloaded_df.collect()) == [(0, 15), (1, 16), (2, 17)]
    assert len({Path(file).parent for file in reloaded_df.inputFiles()}) == 3
    assert (
        max(file.stat().st_size for file in Path(warehouse.root).rglob("*.json")) < 800
    )


@pytest.mark.parametrize(
    ("stream", "result", "table"),
    [
        (orders.daily_sales, orders.DAILY_SALES, schema.ORDERS),
        (reviews.seller_alerts, reviews.SELLER_ALERTS, schema.REVIEWS),
    ],
)
def test_batches_do_not_rescan_order_items_or_leak_scratch_files(
    spark, warehouse, tmp_path, stream, result, table
):
    exports_dir = write_exports(tmp_path / "exports", order_items=[{"price": "7"}])
    items_df = read_export(spark, exports_dir, schema.ITEMS)
    writer = stream(
        warehouse, read_inbox(warehouse, table, max_bytes_per_batch=1), items_df
    )
    Path(exports_dir, "order_items.parquet").write_bytes(b"")
    for i in range(5):
        pq.write_table(
            create_arrow_table(table, [{}]),
            Path(inbox_path(warehouse, table), f"{i}.parquet"),
        )
    scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    run_available_now(warehouse, writer)
    assert set(scratch_dir.iterdir()) == paths_before
    assert {row[-1] for row in warehouse.read(result).collect()} in ({5}, {5 * 7})


def test_lookup_prunes_buckets_by_batch_keys(spark, warehouse):
    squares_df = spark.range(1000).selectExpr("id", "id * id AS square")
    lookup = StaticLookup(warehouse, "squares", squares_df, "id", bucket_rows=50)
    matched_df = lookup.rows_for(spark.range(7, 8))
    for file in Path(warehouse.root).rglob("*.parquet"):
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist():
            file.write_bytes(b"")
    assert matched_df.collect() == [(7, 49)]
