"""Tests for CSV ingestion into the raw layer. All data, including invalid records, is synthetic."""

import csv
import gzip
import io
import logging
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import expr

from cartloom import cli, schema
from cartloom.layers.raw import RawLayer
from cartloom.operators.csv_typing import cast_records
from cartloom.operators.integrity import ConstraintViolation
from cartloom.runtime.filesystem import FileSystem
from cartloom.runtime.scratch import materialize
from cartloom.schema import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, REVIEWS, SELLERS
from cartloom.sources.csv_folder import CsvFolder, match_table_by_file_name
from cartloom.sources.csv_records import CsvRecords
from cartloom.sources.exports import read_export
from tests.support import assert_same_rows, settings

CSV_FILES = {
    "shop_customers_dataset.csv": (CUSTOMERS, "c1,u1,01037, São Paulo ,SP"),
    "geolocation.csv": (GEOLOCATION, "1037,-23.5,-46.5,a,SP\n1037,-23.5,-46.5,a,SP"),
    "product_category_name_translation.csv": (schema.CATEGORIES, "artes,art"),
    "sellers 1+1%.csv": (SELLERS, "s1,2.0,b,RJ"),
    "products.csv": (schema.PRODUCTS, "p1,artes,40.0\np2,Artes\np3,jogos\np4"),
    "orders.csv": (
        ORDERS,
        "o1,c1,delivered,2018-11-04 00:30:00,,,,2018-11-20 00:00:00",
    ),
    "order_items.csv": (ITEMS, "o1,1,p1,s1,2018-11-05,10.005,1"),
    "order_payments.csv": (schema.PAYMENTS, "o1,1,voucher,1,11.01"),
    "order_reviews.csv": (
        REVIEWS,
        'r1,o1,9,"NA","a,\n\n""b"" \\",2018-11-21 00:00:00,2018-11-22',
    ),
}
EXPECTED_ROW_COUNTS = [1, 2, 1, 1, 4, 1, 1, 1, 1]


def write_csv_file(folder, name, table, body, line_end="\n"):
    text = f"\ufeff{','.join(table.columns)}\n\n{body}\n  \n"
    (folder / name).write_bytes(text.replace("\n", line_end).encode())


def get_row_counts(raw):
    counts = dict(raw.row_counts().collect())
    return [counts[table.name] for table in schema.SOURCE_TABLES]


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "source"
    path.mkdir()
    for name, (table, body) in CSV_FILES.items():
        write_csv_file(path, name, table, body)
    return path


@pytest.fixture
def source(spark, folder):
    return CsvFolder(spark, folder)


@pytest.fixture(params=["128m", "40"], ids=["whole files", "tiny blocks"])
def either_reader(spark, folder, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield CsvFolder(spark, folder)


@pytest.fixture
def raw(warehouse):
    return RawLayer(warehouse)


def test_load_casts_types_and_cleans_values(raw, source, caplog):
    with caplog.at_level(logging.INFO, "cartloom"):
        report = raw.load(source, strict=True).report.collect()
    assert {row.file_name for row in report if row.loaded} == set(CSV_FILES)
    assert all(row.counts_match for row in raw.reconcile(source).collect())
    assert raw.read(CUSTOMERS).first() == ("c1", "u1", 1037, " São Paulo ", "SP")
    assert raw.read(ITEMS).first().price == Decimal("10.01")
    review = (
        "r1",
        "o1",
        9,
        None,
        'a,\n\n"b" \\',
        date(2018, 11, 21),
        datetime(2018, 11, 22),
    )
    assert raw.read(REVIEWS).first() == review
    categories = [row[1] for row in sorted(raw.read(schema.PRODUCTS).collect())]
    assert categories == ["artes", None, None, None]
    assert {
        "products: inserted 4 rows",
        "products: 2 unknown categories became null",
    } <= set(caplog.messages)


def test_reload_appends_only_to_tables_without_a_natural_key(raw, source):
    tables = [CUSTOMERS, GEOLOCATION]
    raw.load(source, tables)
    initial_points = sorted(raw.read(GEOLOCATION).collect())
    reasons = {
        row.entity: row.reason for row in raw.load(source, tables).report.collect()
    }
    assert reasons == {"customers": "key already stored", "geolocation": None}
    points = sorted(raw.read(GEOLOCATION).collect())
    assert points[:2] == initial_points
    assert len({point.geolocation_id for point in points}) == 4

    raw.truncate([GEOLOCATION])
    raw.load(source, [GEOLOCATION])
    assert sorted(raw.read(GEOLOCATION).collect()) == initial_points


def test_strict_load_fails_fast_and_resumes_after_a_fix(raw, source, folder):
    write_csv_file(folder, "geolocation_2.csv", GEOLOCATION, "1,0,0,a,SPX")
    with pytest.raises(
        ConstraintViolation, match="geolocation_2.csv: invalid geolocation_state"
    ):
        raw.load(source, load_id="monday", strict=True)
    assert get_row_counts(raw) == [1, 0, 0, 0, 0, 0, 0, 0, 0]

    write_csv_file(folder, "geolocation_2.csv", GEOLOCATION, "")
    assert raw.load(source, load_id="monday", strict=True).report.count() == len(
        CSV_FILES
    )
    assert get_row_counts(raw) == EXPECTED_ROW_COUNTS


@contextmanager
def crash_before_publishing_orders():
    create_text = FileSystem.create_text

    def crash_on_orders(fs, path, text):
        if f"/{ORDERS.name}/" in path:
            raise OSError("lost")
        create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(FileSystem, "create_text", crash_on_orders)
        yield


def test_load_with_quarantine_resumes_after_a_crash(raw, source, folder):
    write_csv_file(
        folder, "orders 2.csv", ORDERS, "o2,nobody,created,2018-11-04,,,,2018-11-20"
    )
    records = CsvRecords(materialize(source.as_records()))
    with crash_before_publishing_orders():
        raw.load_with_quarantine(records, load_id="monday")
    quarantined = raw.load_with_quarantine(records, load_id="monday").collect()
    assert [(row.file_name, row.reason) for row in quarantined] == [
        ("orders 2.csv", "orphan")
    ]
    assert get_row_counts(raw) == EXPECTED_ROW_COUNTS


def test_retry_after_a_crash_does_not_duplicate_rows(raw, source):
    with crash_before_publishing_orders():
        raw.load(source, load_id="monday")
    assert len(raw.warehouse.unused_folders(ORDERS.name)) == 1
    assert raw.load(source, load_id="monday").report.count() == len(CSV_FILES)
    assert get_row_counts(raw) == EXPECTED_ROW_COUNTS

    raw.truncate([schema.CATEGORIES])
    assert get_row_counts(raw) == [1, 2, 0, 1, 0, 1, 0, 1, 1]


def test_reads_crlf_line_endings(folder, either_reader):
    write_csv_file(
        folder, "sellers 1+1%.csv", SELLERS, "s1,1,a,RJ\ns2,1,b,SP", line_end="\r\n"
    )
    write_csv_file(
        folder, "geolocation.csv", GEOLOCATION, '1,0,0,"a\nb",SP', line_end="\r\n"
    )
    records = either_reader.by_table([SELLERS, GEOLOCATION])
    sellers, points = (
        cast_records(df, table).collect() for table, df in records.items()
    )
    assert sorted(row.seller_state for row in sellers) == ["RJ", "SP"]
    assert [(row.geolocation_city.split(), row.fault) for row in points] == [
        (["a", "b"], None)
    ]


@pytest.mark.parametrize("city", ["seller_city, a", '\nseller_city,\n\n""b""\r\n'])
def test_large_file_is_split_across_partitions(spark, folder, like_a_cluster, city):
    lines = ["seller_state,seller_city,seller_zip_code_prefix,seller_id"]
    lines += [f'SP,"{city}",{i},s{i}' for i in range(3000)]
    (folder / "sellers 1+1%.csv").write_bytes("\n".join(lines).encode())
    source = CsvFolder(spark, folder)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        typed_df = cast_records(source.by_table([SELLERS])[SELLERS], SELLERS)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            rows = typed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.seller_zip_code_prefix for row in rows) == list(range(3000))
    assert {row.seller_city for row in rows} == {city.replace('""', '"')}
    assert max(Counter(row.task for row in rows).values()) < 500


def test_reads_compressed_files_and_logs_missing_files(folder, either_reader, caplog):
    plain_path = folder / "order_reviews.csv"
    (folder / "order_reviews.csv.gz").write_bytes(
        gzip.compress(plain_path.read_bytes())
    )
    (folder / "orders.csv").rename(folder / "bestellungen.csv")
    records = either_reader.by_table([REVIEWS, ORDERS])
    plain_row, compressed_row = cast_records(records[REVIEWS], REVIEWS).collect()
    assert plain_row[1:] == compressed_row[1:]
    assert records[ORDERS].isEmpty() and "shop_orders: no file" in caplog.text
    assert "bestellungen.csv" in caplog.text


def test_quote_in_an_unquoted_field_is_literal(folder, either_reader):
    write_csv_file(folder, "sellers 1+1%.csv", SELLERS, 's1,1,d"Oeste,RJ\ns2,1,b,SP')
    write_csv_file(
        folder, "sellers 2.csv", SELLERS, 's3,1,5" tall,RJ\ns4,1,"two\nlines",SP'
    )
    sellers = cast_records(
        either_reader.by_table([SELLERS])[SELLERS], SELLERS
    ).collect()
    assert sorted(row.seller_city for row in sellers) == [
        '5" tall',
        "b",
        'd"Oeste',
        "two\nlines",
    ]


@pytest.mark.parametrize("block_bytes", ["128m", "150"])
def test_record_boundaries_match_python_csv_reader(spark, tmp_path, block_bytes):
    rng = Random(1)
    tokens = ['"', '""', ',"', '",', "a", ",", "\n", "\n", "\r\n", "\r", "\nplain" * 40]
    texts = {
        f"sellers {n}.csv": "id\n" + "".join(rng.choices(tokens, k=90))
        for n in range(4)
    }
    expected = []
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
        lines = io.StringIO(text, newline="").readlines()
        reader = csv.reader(lines)
        records = (
            "".join(lines[a:b]) for a, b in pairwise([reader.line_num for _ in reader])
        )
        expected += [
            (name, "id", record.rstrip("\r\n")) for record in records if record.strip()
        ]
    overrides = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        actual_df = CsvFolder(spark, tmp_path).as_records()
    assert [row[2:] for row in sorted(actual_df.collect())] == expected


def test_load_handles_very_wide_record_and_long_non_ascii_file_name(
    spark, raw, tmp_path
):
    header = ",".join(SELLERS.columns)
    long_name = "продавцы_выгрузка_за_январь_2024" * 9 + ".csv"
    files = {
        long_name: "s1,1,a,SP",
        "wide.csv": "s2,1,a,SP" + ',"x"' * 21_000,
        "z/.csv": "s3,1,a,SP",
    }
    rows = [
        (i, SELLERS.name, name, header, text)
        for i, (name, text) in enumerate(files.items())
    ]
    records = CsvRecords(spark.createDataFrame(rows, schema.CSV_RECORDS.ddl))
    report = raw.load(
        records.write_folder(str(tmp_path / "parts")), [SELLERS]
    ).report.collect()
    outcomes = {
        row.file_name: (row.n_records, row.n_rows, row.reason) for row in report
    }
    loaded = (1, 1, None)
    rejected = (1, 0, "malformed")
    assert outcomes == {long_name: loaded, "wide.csv": rejected, "z/.csv": loaded}


def test_source_text_is_scanned_once(folder, source):
    records = source.by_table([SELLERS, REVIEWS])
    for name in CSV_FILES:
        (folder / name).write_bytes(b"")
    assert [df.count() for df in records.values()] == [1, 1]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("products_by_category.csv", schema.PRODUCTS),
        ("product_category_name_translation.csv", schema.CATEGORIES),
        ("items_2.csv.gz", ITEMS),
        ("ORDERS.CSV", ORDERS),
        ("orders.json", None),
        ("notes.csv", None),
    ],
)
def test_file_name_matches_at_most_one_table(name, table):
    assert match_table_by_file_name(name) is table


def test_write_folder_splits_large_files_and_round_trips(spark, awkward_dir, tmp_path):
    records = CsvRecords(read_export(spark, awkward_dir, schema.CSV_RECORDS))
    folder_source = records.write_folder(str(tmp_path / "parts"), records_per_part=4)
    parts = tmp_path.glob("parts/*/part=order_reviews-*")
    assert max(Counter(part.name.split("-")[1] for part in parts).values()) > 2
    expected_df, actual_df = (
        cast_records(source.by_table([REVIEWS])[REVIEWS], REVIEWS)
        for source in (records, folder_source)
    )
    assert_same_rows(
        actual_df.collect(), expected_df.select(actual_df.columns).collect()
    )


@pytest.mark.parametrize("line_breaks", ["", "\r\n"])
def test_write_folder_round_trips_arbitrary_text(spark, tmp_path, line_breaks):
    rng = Random(1)
    alphabet = (
        ',,,""" a#\\\t\x00\x85\N{BYTE ORDER MARK}\N{LINE SEPARATOR}🙂' + line_breaks
    )
    headers = [
        ",".join(SELLERS.columns[:n]) + end
        for n in (3, 4)
        for end in ("", *line_breaks)
    ]
    rows = [
        (
            i,
            SELLERS.name,
            "f",
            rng.choice(headers),
            "".join(rng.choices(alphabet, k=i % 12)),
        )
        for i in range(5000)
    ]
    records = CsvRecords(spark.createDataFrame(rows, schema.CSV_RECORDS.ddl))
    fields = expr(
        "transform(slice(fields, 1, least(n_fields, 4)), field -> nullif(field, ''))"
    )
    expected, actual = (
        source.by_table([SELLERS])[SELLERS].select("n_fields", fields).collect()
        for source in (records, records.write_folder(str(tmp_path / "parts")))
    )
    assert_same_rows(actual, expected)


def test_as_records_preserves_file_order(spark, folder, source):
    lines = [f's{i},1," a,""b"" ",SP' for i in range(1000)] + ["s,1", "s,1,a,SP,"]
    write_csv_file(folder, "sellers 1+1%.csv", SELLERS, "\n".join(lines[1:]))
    write_csv_file(folder, "sellers 0.csv", SELLERS, lines[0])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records = sorted(source.as_records().collect())
    assert [row.record_text for row in records if row.entity == SELLERS.name] == lines


def test_cli_checks_types_of_landed_files(spark, folder, warehouse, capsys):
    write_csv_file(folder, "sellers 2.csv", SELLERS, "s2,one,a,SP")
    assert cli.main(["land", str(folder), warehouse.root]) == 0
    assert cli.main(["run", "check_types", warehouse.root]) == 0
    assert "|sellers 2.csv|seller_zip_code_prefix|one " in capsys.readouterr().out


def test_cli_builds_and_queries_a_warehouse(spark, folder, warehouse, capsys):
    assert cli.main(["build", str(folder), warehouse.root, "--strict"]) == 0
    assert (
        cli.main(
            ["sql", warehouse.root, "SELECT customer_city_norm FROM stg_customers"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "11.01" in stdout and "sao paulo" in stdout
    assert cli.main(["load", str(folder), warehouse.root, "--strict"]) == 1
    assert cli.main(["sql", warehouse.root, "SELECT * FROM nothing"]) == 1
    for invalid_folder in (folder / "missing", folder.parent):
        assert cli.main(["load", str(invalid_folder), warehouse.root, "--replace"]) == 1
    assert get_row_counts(RawLayer(warehouse)) == EXPECTED_ROW_COUNTS

    def run_reconcile_and_audit():
        commands = (["reconcile"], ["audit", "--strict"])
        return [
            cli.main([*command, str(folder), warehouse.root]) for command in commands
        ]

    stored_files = set(Path(warehouse.root).rglob("*"))
    assert run_reconcile_and_audit() == [0, 0]
    write_csv_file(folder, "sellers 2.csv", SELLERS, "s2,1,a,SP")
    assert run_reconcile_and_audit() == [1, 1]
    assert set(Path(warehouse.root).rglob("*")) == stored_files


def test_missing_file_fails_before_any_table_is_truncated(raw, source, folder, caplog):
    raw.load(source, [CUSTOMERS])
    (folder / "order_reviews.csv").rename(folder / "opinions.csv")
    for command in (["load", "--replace"], ["load", "--strict"], ["build", "--strict"]):
        assert cli.main([*command, str(folder), raw.warehouse.root]) == 1
    assert caplog.text.count("no source file for order_reviews") == 3
    with pytest.raises(FileNotFoundError, match="order_reviews"):
        raw.load(source, strict=True)
    assert get_row_counts(raw) == [1, 0, 0, 0, 0, 0, 0, 0, 0]


def test_cli_validates_source_files(spark, folder, tmp_path):
    (folder / "notes.txt").write_text("no table takes this")
    assert cli.main(["check", str(folder), "--strict"]) == 0
    (folder / "sellers [2].csv").write_text("seller_id,seller_id,phone\na,b,c\n")
    (folder / "orders.csv").write_text("")
    assert (
        cli.main(["check", str(folder), "--strict", "--output", str(tmp_path / "out")])
        == 1
    )
    assert sorted(
        spark.read.parquet(str(tmp_path / "out")).filter("verdict != 'ok'").collect()
    ) == [
        ("", "notes.txt", 0, [], [], "unassigned"),
        (
            "sellers",
            "sellers [2].csv",
            1,
            sorted(SELLERS.columns[1:]),
            ["phone", "seller_id"],
            "bad_header",
        ),
        ("shop_orders", "orders.csv", 0, sorted(ORDERS.columns), [""], "bad_header"),
    ]


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "profile_shape" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "profile_shape", sample_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9
