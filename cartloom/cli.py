"""The command line: build a warehouse from CSV files, or run any job over table exports."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartloom.layers.audit import audit_layers
from cartloom.layers.build import build_warehouse
from cartloom.layers.marts import build_marts, describe_marts
from cartloom.layers.raw import RawLayer
from cartloom.layers.staging import build_staging
from cartloom.operators.deliveries import BAD_HEADER, MISSING_FILE, OK, check_delivery
from cartloom.operators.integrity import ConstraintViolation
from cartloom.operators.profiling import compute_table_shapes
from cartloom.plans import discover_jobs, stores_tables
from cartloom.runtime.scratch import materialize
from cartloom.runtime.session import STARTUP_SETTINGS, recommended_settings
from cartloom.schema import CSV_RECORDS, SOURCE_TABLES
from cartloom.sources.csv_folder import CsvFolder
from cartloom.sources.csv_records import require_files
from cartloom.sources.warehouse import TableNotFoundError, Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.action is None:
        for name, job in jobs.items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.action is _run and args.warehouse and not stores_tables(jobs[args.job]):
        parser.error(f"{args.job} stores no tables, so it takes no --warehouse")

    logging.basicConfig(format="%(levelname)s %(message)s")
    log = logging.getLogger("cartloom")
    log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("cartloom")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    try:
        with recommended_settings(spark):
            result_df = args.action(spark, args)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show(args.rows, truncate=False)
            if args.fails_if and args.strict:
                _require_checks_passed(result_df, args)
    except (
        AnalysisException,
        ConstraintViolation,
        TableNotFoundError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _require_checks_passed(checks_df: DataFrame, args: argparse.Namespace) -> None:
    """Raise if a source file is missing or a check failed. Called after results are output."""
    require_files(CsvFolder(checks_df.sparkSession, args.source))
    if n_failed := checks_df.filter(args.fails_if).count():
        raise ConstraintViolation(f"{n_failed} of {checks_df.count()} checks failed")


def _open_source(spark: SparkSession, args: argparse.Namespace) -> CsvFolder:
    source = CsvFolder(spark, args.source)
    if len(source.absent_tables()) == len(SOURCE_TABLES):
        raise FileNotFoundError(
            f"no file in {args.source} is named after a source table"
        )
    if args.strict or args.replace:
        require_files(source)
    return source


def _run_build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    build_warehouse(warehouse, _open_source(spark, args), args.load_id, args.strict)
    return describe_marts(warehouse)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = _open_source(spark, args)
    raw_layer = RawLayer(Warehouse(spark, args.warehouse))
    if args.replace:
        raw_layer.truncate()
    report_df = raw_layer.load(source, load_id=args.load_id, strict=args.strict).report
    return report_df.orderBy("loaded", "entity", "file_name")


def _run_land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    records_df = _open_source(spark, args).as_records()
    warehouse = RawLayer(Warehouse(spark, args.warehouse)).warehouse
    return warehouse.replace(CSV_RECORDS.name, records_df).groupBy("entity").count()


def _run_reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    source = CsvFolder(spark, args.source)
    return materialize(RawLayer(Warehouse(spark, args.warehouse)).reconcile(source))


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    checks_df = materialize(check_delivery(CsvFolder(spark, args.source).files()))
    return checks_df.orderBy(checks_df.verdict == OK, "verdict", "entity", "file_name")


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    checks_df = audit_layers(
        Warehouse(spark, args.warehouse), CsvFolder(spark, args.source)
    )
    return materialize(checks_df).orderBy("passed", "entity", "measure", "layer")


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return compute_table_shapes(build_staging(Warehouse(spark, args.warehouse)))


def _run_marts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    build_marts(warehouse)
    return describe_marts(warehouse)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Warehouse(spark, args.warehouse).create_views()
    return spark.sql(args.query)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.compact(args.table)
    unused_folders = [(folder,) for folder in warehouse.unused_folders(args.table)]
    return spark.createDataFrame(unused_folders, "unused_folder string")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = {"target": args.warehouse} if args.warehouse else {}
    return discover_jobs()[args.job](spark, args.data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    output, source, warehouse, load_opts, check_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output.add_argument("--output", help="write the result to this new Parquet folder")
    output.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )
    source.add_argument("source", help="a folder of CSV files")
    warehouse.add_argument("warehouse", help="the warehouse's root folder")
    load_opts.add_argument(
        "--load-id", help="a name for the load, under which it can be resumed"
    )
    load_opts.add_argument(
        "--strict", action="store_true", help="stop at the first rejected file"
    )
    check_opts.add_argument(
        "--strict", action="store_true", help="exit with 1 if any check fails"
    )

    parser = argparse.ArgumentParser(prog="cartloom", description=__doc__)
    parser.set_defaults(strict=False, replace=False, fails_if=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, action, summary, *parents, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action, **defaults)
        return subparser

    add_command(
        "build",
        _run_build,
        "load, stage and build the marts",
        source,
        warehouse,
        load_opts,
        output,
    )
    load_parser = add_command(
        "load",
        _run_load,
        "append to the raw tables",
        source,
        warehouse,
        load_opts,
        output,
    )
    load_parser.add_argument(
        "--replace", action="store_true", help="empty the raw tables first"
    )
    add_command(
        "land",
        _run_land,
        "store CSV records untyped, to check them",
        source,
        warehouse,
        output,
    )
    reconcile_defaults = {"fails_if": "NOT counts_match", "strict": True}
    add_command(
        "reconcile",
        _run_reconcile,
        "compare row counts",
        source,
        warehouse,
        output,
        **reconcile_defaults,
    )
    check_defaults = {"fails_if": f"verdict IN ('{MISSING_FILE}', '{BAD_HEADER}')"}
    add_command(
        "check",
        _run_check,
        "check file names and headers",
        source,
        check_opts,
        output,
        **check_defaults,
    )
    audit_defaults = {"fails_if": "NOT passed"}
    add_command(
        "audit",
        _run_audit,
        "trace rows and money",
        source,
        warehouse,
        check_opts,
        output,
        **audit_defaults,
    )
    add_command("stage", _run_stage, "rebuild the staging tables", warehouse, output)
    add_command("marts", _run_marts, "rebuild the marts", warehouse, output)
    add_command(
        "sql", _run_sql, "query the warehouse's tables", warehouse, output
    ).add_argument("query")
    add_command(
        "compact", _run_compact, "merge a table's files", warehouse, output
    ).add_argument("table")
    add_command("jobs", None, "list the jobs that 'run' knows")
    run_parser = add_command(
        "run", _run, "run a job over a folder of Parquet exports", output
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per table"
    )
    run_parser.add_argument(
        "--warehouse", help="where the job stores its tables and models"
    )
    return parser
