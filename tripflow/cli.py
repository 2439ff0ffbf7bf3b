"""Command-line interface for maintaining a target's tables or running a query on a folder of tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.metrics import sort_by_weekday
from tripflow.plans import csv_loads, inspection, layers, live, maintenance
from tripflow.queries import all_queries
from tripflow.session import build_session
from tripflow.sources.inputs import ColumnTypeMismatchError
from tripflow.sources.sinks import CheckpointMismatchError
from tripflow.sources.tables import TableOwnershipError, MissingTableError
from tripflow.targets import ConfigError, Target, load_targets, select_target

# Exit status when trips were erased from all tables but may remain in retired files.
EXIT_ERASURE_INCOMPLETE = 3

_LOAD_COMMANDS = {
    "update": layers.update,
    "full-refresh": layers.full_refresh,
    "rebuild": layers.rebuild,
    "change-rule": maintenance.change_rule,
}
_INSPECTION_COMMANDS = {"validate": inspection.validate, "preview": inspection.preview}
# Errors the user can fix, reported without a traceback.
_HANDLED_ERRORS = (
    ColumnTypeMismatchError,
    ConfigError,
    TableOwnershipError,
    CheckpointMismatchError,
    MissingTableError,
    inspection.LayerValidationError,
    layers.RebuiltBronzeError,
    layers.RuleChangedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        if args.command == "query":
            _run_query(build_session(args.master), args)
            return 0
        target = select_target(load_targets(args.config), args.target)
        spark = build_session(args.master)
        _run_on_target(spark, target, args).show(args.rows, truncate=False)
        return _report_leftover_files(spark, target) if args.command == "erase" else 0
    except _HANDLED_ERRORS as error:
        print(f"tripflow: {error}", file=sys.stderr)
        return 1


def _report_leftover_files(spark: SparkSession, target: Target) -> int:
    retired_files = maintenance.list_retired_files(spark, target)
    if retired_files.isEmpty():
        return 0
    print(
        "tripflow: No table has the trips now, but the erasure is incomplete until you remove:",
        file=sys.stderr,
    )
    for row in retired_files.toLocalIterator():
        print(row.path, file=sys.stderr)
    return EXIT_ERASURE_INCOMPLETE


def _run_on_target(
    spark: SparkSession, target: Target, args: argparse.Namespace
) -> DataFrame:
    if args.command == "change-rule" and args.compare:
        before = inspection.snapshot_silver(layers.open_layers(spark, target))
        tables = maintenance.change_rule(spark, target)
        return inspection.diff_silver_snapshots(
            tables, before, inspection.snapshot_silver(tables)
        )
    if args.command in _LOAD_COMMANDS:
        return sort_by_weekday(_LOAD_COMMANDS[args.command](spark, target).gold.read())
    if args.command == "compact":
        return inspection.get_storage_stats(
            maintenance.compact(spark, target, args.file_mb << 20)
        )
    if args.command == "erase":
        return inspection.weekday_counts(
            maintenance.erase_trips(spark, target, spark.read.parquet(args.ids))
        )
    if args.command == "retired-files":
        retired_files = maintenance.list_retired_files(spark, target)
        if args.output:
            retired_files.select("path").write.text(args.output)
        return retired_files
    tables = layers.open_layers(spark, target)
    if args.command == "live":
        return live.update_live(tables, args.job)
    if args.command == "ingest-csv":
        return csv_loads.ingest_landing_folder(
            args.folder, tables.bronze.store, zone=target.time_zone
        ).audit.read()
    return _INSPECTION_COMMANDS[args.command](tables)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=30,
        help="rows of the result to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_target_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument("--config", required=True, help="TOML file of targets")
        subparser.add_argument(
            "--target", default="dev", help="name of the target (default: %(default)s)"
        )
        return subparser

    for name, handler in {**_LOAD_COMMANDS, **_INSPECTION_COMMANDS}.items():
        add_target_command(name, _docstring_summary(handler))
    subparsers.choices["change-rule"].add_argument(
        "--compare", action="store_true", help="show the rows gained and lost"
    )
    live_parser = add_target_command(
        "live", "Bring a live table in the gold schema up to date with bronze."
    )
    live_parser.add_argument("job", choices=live.LIVE_JOBS)
    ingest_parser = add_target_command(
        "ingest-csv", "Take newly landed CSV files into tables in the bronze schema."
    )
    ingest_parser.add_argument("folder")
    compact_parser = add_target_command(
        "compact", "Merge the small files of bronze and silver."
    )
    compact_parser.add_argument(
        "--file-mb",
        type=int,
        default=maintenance.TARGET_FILE_BYTES >> 20,
        help="wanted size of a file",
    )
    erase_parser = add_target_command(
        "erase",
        "Take trips out of all tables for good; exits with 3 if files are left to remove.",
    )
    erase_parser.add_argument(
        "ids", help="Parquet file or folder with a column trip_id"
    )
    retired_parser = add_target_command(
        "retired-files",
        "List the files that no table reads any more, for you to remove.",
    )
    retired_parser.add_argument(
        "--output", help="write all their paths as text to this new folder"
    )

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of Parquet tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    return parser


def _docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]
