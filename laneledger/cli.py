"""Command-line interface. Run `python -m laneledger` or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from laneledger.jobs import loading, review
from laneledger.plans.catalog import get_named_queries
from laneledger.runtime import build_session
from laneledger.schemas import BASE_TABLES, Table
from laneledger.sources.exports import export_parquet
from laneledger.sources.tables import read_ledger
from laneledger.sources.warehouse import Warehouse

_DATA_HELP = "folder with one <table>.parquet per table"
_WAREHOUSE_HELP = "the output folder of an earlier job"


def _read_input_files(
    spark: SparkSession, args: argparse.Namespace
) -> dict[Table, DataFrame]:
    paths = dict(zip(BASE_TABLES, (args.shipments, args.costs, args.plan)))
    return loading.read_files(spark, paths, args.quoted)


def _run_review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    exports = review.run_weekly_review(
        Warehouse(spark, args.output), _read_input_files(spark, args)
    )
    return exports[review.SUMMARY_EXPORT]


def _run_append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return loading.append_deliveries(
        Warehouse(spark, args.output), _read_input_files(spark, args)
    )


def _run_snapshot(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    for table, df in Warehouse(spark, args.warehouse).ledger().tables.items():
        df.write.parquet(f"{args.data}/{table.name}.parquet")
    return read_ledger(spark, args.data).constraint_summary()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_named_queries()[args.query]
    has_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if has_output_dir
        else query(spark, args.data)
    )
    return (
        export_parquet(result, f"{args.output}/results", args.query)
        if args.output
        else result
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.data:
        ledger = read_ledger(spark, args.data)
    else:
        ledger = Warehouse(spark, args.warehouse).ledger()
    ledger.register_views()
    return spark.sql(args.statement)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "laneledger", description="Plan-versus-actual freight costs."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="result rows to print (default 20)"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="describe the named queries")

    files = argparse.ArgumentParser(add_help=False)
    for name in ("shipments", "costs", "plan"):
        files.add_argument(
            f"--{name}", required=True, help="a CSV file, folder or pattern"
        )
    files.add_argument(
        "--output", required=True, help="folder for the tables and exports"
    )
    files.add_argument(
        "--quoted", action="store_true", help="values may be in double quotes"
    )
    command = commands.add_parser(
        "review", parents=[files], help="run the weekly job on CSV files"
    )
    command.set_defaults(action=_run_review)
    command = commands.add_parser(
        "append", parents=[files], help="add CSV lines not loaded yet"
    )
    command.set_defaults(action=_run_append)

    command = commands.add_parser(
        "snapshot", help="copy the loaded tables into a new data folder"
    )
    command.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.set_defaults(action=_run_snapshot)

    command = commands.add_parser("run", help="run a named query on Parquet tables")
    command.add_argument("query", choices=get_named_queries(), metavar="query")
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.add_argument(
        "--output", help="folder for the result and all that the query stores"
    )
    command.set_defaults(action=_run_query)

    command = commands.add_parser(
        "sql", help="run SQL on the base tables and the eight reports"
    )
    command.add_argument("statement")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=_DATA_HELP)
    source.add_argument("--warehouse", help=_WAREHOUSE_HELP)
    command.set_defaults(action=_sql)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
    else:
        spark = SparkSession.getActiveSession() or build_session()
        args.action(spark, args).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
