"""Test the CSV jobs against a pure-Python reference implementation."""

from collections import Counter
from decimal import Decimal

import pytest

from cartloom import schema
from cartloom.layers.raw import QUARANTINE
from cartloom.plans import discover_jobs
from cartloom.plans.loading import jobs as loading
from cartloom.plans.marts.jobs import fact_daily_orders
from cartloom.plans.quality import jobs as quality
from cartloom.plans.streams.jobs import stream_csv_ingest
from cartloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SOURCE_TABLES,
)
from tests.csv_model import Database, read_records, split
from tests.support import assert_same_rows, read_rows

APPENDED_TABLES = {
    loading.load_customers: [CUSTOMERS],
    loading.load_sellers: [SELLERS],
    loading.load_orders: [CUSTOMERS, ORDERS],
    loading.load_items: [CUSTOMERS, SELLERS, PRODUCTS, ORDERS, schema.ITEMS],
    loading.load_payments: [CUSTOMERS, ORDERS, schema.PAYMENTS],
    loading.load_reviews: [CUSTOMERS, ORDERS, schema.REVIEWS],
}
JOBS = [
    quality.check_source_files,
    quality.check_not_null,
    quality.check_types,
    quality.check_primary_key,
    *(job for job in discover_jobs().values() if job.__module__ == loading.__name__),
    stream_csv_ingest,
]


@pytest.fixture(scope="module")
def records(data_dir):
    return read_records(data_dir)


@pytest.fixture(scope="module")
def loaded(records):
    database = Database()
    database.load_files(records)
    return database


def assert_warehouse_matches_database(warehouse, database):
    for table in SOURCE_TABLES:
        stored_rows = warehouse.read(table.name).select(table.columns).collect()
        assert_same_rows(stored_rows, (row.values() for row in database.rows[table]))


def test_missing_required_values(runs, records):
    expected = []
    for table in SOURCE_TABLES:
        checked_records = [
            r for r in records if r.table == table and not r.is_malformed
        ]
        for name in table.required_columns:
            files_with_nulls = [r.file for r in checked_records if name not in r.texts]
            expected.append(
                (
                    table.name,
                    name,
                    len(checked_records),
                    len(files_with_nulls),
                    len(set(files_with_nulls)),
                )
            )
    assert_same_rows(runs[quality.check_not_null].rows, expected)


def test_invalid_fields(runs, records):
    expected = [
        (r.source["record_id"], *r.file, name, r.texts[name])
        for r in records
        for name in r.invalid_columns
    ]
    assert_same_rows(runs[quality.check_types].rows, expected)


def test_primary_key_conflicts(runs, data_dir, records):
    expected = []
    for table in SOURCE_TABLES:
        existing_keys = {
            tuple(row[name] for name in table.key) for row in read_rows(data_dir, table)
        }
        for key, n in Counter(
            r.key for r in records if r.table == table and r.key
        ).items():
            if n > 1 or key in existing_keys:
                key_suffix = "".join(map(str, key[1:]))
                expected.append(
                    (table.name, key[0], key_suffix, n, int(key in existing_keys))
                )
    assert_same_rows(runs[quality.check_primary_key].rows, expected)


def test_raw_load_reports_each_file_and_stores_accepted_files(runs, records):
    database = Database()
    run = runs[loading.load_all_raw]
    assert_same_rows((row[:-1] for row in run.rows), database.load_files(records))
    assert all((row.reason is None) == row.loaded for row in run.rows)
    assert_warehouse_matches_database(run.warehouse, database)


def test_reload_replaces_all_previous_data(runs, records, loaded):
    n_records = Counter(record.table for record in records)
    row_counts = [
        (table.name, n_records[table], len(loaded.rows[table]))
        for table in SOURCE_TABLES
    ]
    expected = [
        (name, n_source, n_stored, n_source == n_stored)
        for name, n_source, n_stored in row_counts
    ]
    run = runs[loading.reload_and_reconcile]
    assert_same_rows(run.rows, expected)
    # Geolocation has no primary key to reject duplicates, so only truncation removes the old rows.
    assert len(run.warehouse.unused_folders(GEOLOCATION.name)) == 1


def test_audit_reconciles_row_counts_and_amounts_across_layers(runs, records, loaded):
    expected = []
    for table in SOURCE_TABLES:
        money_columns = [
            field.name for field in table.fields if field.kind == schema.MONEY
        ]
        source_rows, stored_rows = [
            r.values for r in records if r.table == table
        ], loaded.rows[table]
        totals = {"rows": (len(source_rows), len(stored_rows))}
        if money_columns:
            totals["amount"] = [
                sum(row.get(name) or 0 for row in rows for name in money_columns)
                for rows in (source_rows, stored_rows)
            ]
        for measure, (source_total, raw_total) in totals.items():
            in_marts = table in (ORDERS, schema.ITEMS) or measure == "amount"
            for layer, upstream_total in [
                ("raw", source_total),
                ("staging", raw_total),
                *[("marts", raw_total)] * in_marts,
            ]:
                reconciliation = (
                    Decimal(upstream_total),
                    Decimal(raw_total),
                    upstream_total == raw_total,
                )
                expected.append((layer, table.name, measure, *reconciliation))
    assert_same_rows(runs[loading.audit_warehouse].rows, expected)


def test_source_file_check_validates_every_file_and_table(runs, data_dir, records):
    tables = {t.name: t for t in SOURCE_TABLES}
    n_records = Counter(r.file for r in records)
    rows = sorted(
        read_rows(data_dir, schema.CSV_RECORDS), key=lambda row: -row["record_id"]
    )
    headers = {(row["entity"], row["file_name"]): row["header_line"] for row in rows}
    missing_tables = set(tables).difference(entity for entity, _ in headers)
    expected = [(name, "", 0, [], [], "missing_file") for name in missing_tables]
    for file, header in headers.items():
        if table := tables.get(file[0]):
            header_columns = split(header.removeprefix("\ufeff"))
            extra_columns = {
                name
                for name in header_columns
                if header_columns.count(name) > table.columns.count(name)
            }
            has_bad_header = extra_columns or set(table.required_columns) - set(
                header_columns
            )
            column_diff = sorted(set(table.columns) - set(header_columns)), sorted(
                extra_columns
            )
            expected.append(
                (
                    *file,
                    n_records[file],
                    *column_diff,
                    "bad_header" if has_bad_header else "ok",
                )
            )
        else:
            expected.append((*file, 0, [], [], "unassigned"))
    assert_same_rows(runs[quality.check_source_files].rows, expected)


def test_resumed_load_matches_uninterrupted_load(runs, data_dir, loaded):
    row_counts = [(table.name, len(loaded.rows[table])) for table in SOURCE_TABLES]
    expected = [(name, n, 0, n) for name, n in row_counts[:5]]
    expected += [(name, 0, n, n) for name, n in row_counts[5:]]
    run = runs[loading.resume_stopped_load]
    assert_same_rows(run.rows, expected)

    rerun_df = loading.resume_stopped_load(runs.spark, data_dir, run.warehouse.root)
    assert_same_rows(rerun_df.collect(), [(name, 0, 0, n) for name, n in row_counts])
    assert_warehouse_matches_database(run.warehouse, loaded)


def test_quarantine_contains_exactly_the_rejected_records(runs, records):
    database = Database()
    expected = [
        (r.source["record_id"], *r.file, r.source["record_text"], reason)
        for r, reason in database.load_records(records)
    ]
    run = runs[loading.load_with_quarantine]
    assert_same_rows(run.rows, expected)
    assert run.warehouse.read(QUARANTINE).count() == len(expected)
    assert_warehouse_matches_database(run.warehouse, database)


@pytest.mark.parametrize("job", APPENDED_TABLES)
def test_append_returns_the_new_rows(runs, data_dir, records, job):
    tables = APPENDED_TABLES[job]
    database = Database(data_dir, exported=tables)
    database.load_files(records, tables)
    expected = [row[:-1] for row in database.appended[tables[-1]]]
    assert_same_rows(runs[job].rows, expected)


def test_categories_load_into_an_empty_table(runs, loaded):
    expected = [row.values() for row in loaded.rows[schema.CATEGORIES]]
    assert_same_rows(runs[loading.load_categories].rows, expected)


def test_products_are_flagged_when_category_is_set_to_null(runs, data_dir, records):
    database = Database(data_dir, exported=[schema.CATEGORIES, PRODUCTS])
    database.load_files(records, [PRODUCTS])
    assert_same_rows(runs[loading.load_products].rows, database.appended[PRODUCTS])


def test_geolocation_load_keeps_duplicates_and_assigns_increasing_ids(
    runs, data_dir, loaded
):
    existing_rows = [(*row.values(), False) for row in read_rows(data_dir, GEOLOCATION)]
    appended_rows = [(*row.values(), True) for row in loaded.rows[GEOLOCATION]]
    points = sorted(runs[loading.load_geolocation].rows, key=lambda row: row[0])
    assert_same_rows((row[1:] for row in points), existing_rows + appended_rows)
    assert len({row.geolocation_id for row in points if row.geolocation_id > 0}) == len(
        points
    )
    assert [row.appended for row in points] == [False] * len(existing_rows) + [
        True
    ] * len(appended_rows)

    warehouse_root = runs[loading.load_geolocation].warehouse.root
    rerun_rows = loading.load_geolocation(
        runs.spark, data_dir, warehouse_root
    ).collect()
    assert_same_rows((row[1:] for row in rerun_rows), existing_rows + 2 * appended_rows)


def test_streaming_ingest_validates_records_individually(runs, records):
    outcome_counts = Counter((record.file, record.fault) for record in records)
    expected = [
        (
            *file,
            *(
                outcome_counts[file, error_type]
                for error_type in (None, "malformed", "invalid", "missing")
            ),
        )
        for file in {record.file for record in records}
    ]
    assert_same_rows(runs[stream_csv_ingest].rows, expected)
