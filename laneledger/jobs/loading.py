"""Full and incremental loads of raw CSV lines into the base tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from laneledger.functions.exact import sum_columns
from laneledger.functions.fields import DUPLICATE_KEY
from laneledger.ledger import Ledger
from laneledger.operators.frames import hint_sort_merge_join, anti_join, union_all
from laneledger.operators.intake import (
    get_accepted_line_ids,
    get_accepted_lines,
    rejected_lines,
)
from laneledger.runtime import run_concurrently
from laneledger.schemas import BASE_TABLES, COUNT, DELIVERED_LINES, TEXT, Table, struct
from laneledger.sources.csv_files import read_delivered_lines, read_quoted_records
from laneledger.sources.warehouse import StoredTable, Warehouse

ACCEPTED = "accepted"

_LINE_COUNT_COLUMNS = (
    "data_lines",
    "inserted_lines",
    "duplicate_lines",
    "invalid_lines",
)
_LOADED_FILES_SCHEMA = struct(
    file_name=TEXT, **dict.fromkeys(_LINE_COUNT_COLUMNS, COUNT)
)
_PROCESSED_LINES_SCHEMA = struct(
    DELIVERED_LINES, line_key=BinaryType(), fields=ArrayType(TEXT)
)


def read_files(
    spark: SparkSession,
    paths: Mapping[Table, str],
    quoted: bool = False,
    own_ids: bool = False,
) -> dict[Table, DataFrame]:
    """Read each table's CSV files as raw lines. See `read_quoted_records` for the options."""

    def read(table: Table, path: str) -> DataFrame:
        if quoted or own_ids:
            return read_quoted_records(spark, path, table, own_ids)
        return read_delivered_lines(spark, path)

    return dict(
        zip(
            paths,
            run_concurrently(spark, [partial(read, *feed) for feed in paths.items()]),
        )
    )


def load_files(
    warehouse: Warehouse,
    paths: Mapping[Table, str],
    quoted: bool = False,
    own_ids: bool = False,
) -> Ledger:
    """Overwrite each base table with the accepted records from its quoted or unquoted CSV files."""
    return load_ledger(warehouse, read_files(warehouse.spark, paths, quoted, own_ids))


def load_table(warehouse: Warehouse, table: Table, lines: DataFrame) -> DataFrame:
    """Overwrite a base table with the accepted lines and its quarantine with the rejected lines.

    Line and file tracking is reset to this load, so later appends add only new lines.
    """
    accepted, processed = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.base(table).replace(get_accepted_lines(lines, table)),
            lambda: _processed_lines_table(warehouse, table).replace(
                lines.drop("raw_line", "fields")
            ),
        ],
    )
    rejected = warehouse.rejected_lines(table).replace(
        rejected_lines(lines, table, accepted)
    )
    _file_counts_table(warehouse, table).replace(_count_lines(processed, rejected))
    return accepted.select(table.columns)


def load_ledger(warehouse: Warehouse, feeds: Mapping[Table, DataFrame]) -> Ledger:
    """Run a full load of each base table from its raw lines."""
    tasks = [partial(load_table, warehouse, *feed) for feed in feeds.items()]
    run_concurrently(warehouse.spark, tasks)
    return warehouse.ledger()


def get_line_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each line's `outcome`: `accepted` with its stored row, or its rejection reason."""
    outcome_dfs = []
    for table in BASE_TABLES:
        accepted = warehouse.base(table).read().filter(F.col("line_id").isNotNull())
        outcome_columns = {"table_name": F.lit(table.name), "outcome": F.lit(ACCEPTED)}
        rejected = (
            warehouse.rejected_lines(table)
            .read()
            .withColumnRenamed("reason", "outcome")
        )
        outcome_dfs += [
            rejected.select("table_name", "line_id", "outcome"),
            accepted.select("line_id", *table.columns).withColumns(outcome_columns),
        ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs)


def quarantine_lines(
    warehouse: Warehouse, feeds: Mapping[Table, DataFrame]
) -> DataFrame:
    """Store and return the lines that a load would reject, without modifying the base tables."""

    def quarantine_feed(table: Table, lines: DataFrame) -> DataFrame:
        rejected = rejected_lines(lines, table, get_accepted_line_ids(lines, table))
        return warehouse.rejected_lines(table).replace(rejected)

    tasks = [partial(quarantine_feed, *feed) for feed in feeds.items()]
    return union_all(run_concurrently(warehouse.spark, tasks))


def loaded_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return cumulative line counts by outcome for each file loaded into a base table."""
    return (
        _file_counts_table(warehouse, table)
        .read()
        .groupBy("file_name")
        .agg(*sum_columns(*_LINE_COUNT_COLUMNS))
    )


def _file_counts_table(warehouse: Warehouse, table: Table) -> StoredTable:
    """Return the table of line counts per file and run. Each run writes to it last."""
    return warehouse.table(f"loaded_files/{table.name}", _LOADED_FILES_SCHEMA, [])


def _processed_lines_table(warehouse: Warehouse, table: Table) -> StoredTable:
    optional_columns = frozenset(["raw_line", "line_key", "fields"])
    path = warehouse.path(f"taken_lines/{table.name}")
    return StoredTable(
        warehouse.spark, path, _PROCESSED_LINES_SCHEMA, ["line_id"], optional_columns
    )


def _count_lines(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    combined = lines.select("file_name", "line_no").unionByName(
        rejected.select("file_name", "reason"), allowMissingColumns=True
    )
    data_lines = F.count_if(F.col("line_no") != 1)
    reason = F.col("reason")
    return combined.groupBy("file_name").agg(
        data_lines.alias("data_lines"),
        (data_lines - F.count(reason)).alias("inserted_lines"),
        F.count_if(reason == DUPLICATE_KEY).alias("duplicate_lines"),
        F.count_if(reason != DUPLICATE_KEY).alias("invalid_lines"),
    )


def append_new_files(warehouse: Warehouse, table: Table, lines: DataFrame) -> DataFrame:
    """Validate and load each unprocessed line exactly once, leaving existing rows unchanged.

    Lines are tracked individually, so a file may arrive in parts or reuse an earlier name. They are
    identified by `line_id`; lines read from files are identified by `line_key` instead, and their
    ids are offset by the highest existing id. Each run stages its batch first, so an interrupted
    batch is completed by the next run before newer lines are processed. Returns `loaded_files`.
    """
    processed = _processed_lines_table(warehouse, table)
    counts = _file_counts_table(warehouse, table)
    target = warehouse.base(table)
    quarantine = warehouse.rejected_lines(table)
    while True:
        label = f"delivery-{counts.version() + 1}"
        is_resuming = processed.has_write(label)
        pending = _filter_unprocessed_lines(
            lines, hint_sort_merge_join(processed.read())
        )
        if counts.exists() and not is_resuming and pending.isEmpty():
            break
        batch = processed.append(pending, label)
        if "fields" not in lines.columns:
            batch = batch.drop("fields")
        existing = hint_sort_merge_join(target.read(before=label))
        new_rows = anti_join(get_accepted_lines(batch, table), existing, table.key)
        inserted = target.append(new_rows, label)
        rejected = quarantine.append(rejected_lines(batch, table, inserted), label)
        counts.append(_count_lines(batch, rejected), label)
        if not is_resuming:
            break
    return loaded_files(warehouse, table)


def _filter_unprocessed_lines(lines: DataFrame, processed: DataFrame) -> DataFrame:
    if "line_key" not in lines.columns:
        return anti_join(lines, processed, ["line_id"])
    max_id = processed.agg(F.max("line_id")).first()[0] or 0
    new_lines = anti_join(lines, processed, ["line_key"])
    return new_lines.withColumn("line_id", F.col("line_id") + max_id)


def append_deliveries(
    warehouse: Warehouse, feeds: Mapping[Table, DataFrame]
) -> DataFrame:
    """Incrementally load every feed. Returns each file's line counts and its table's row count."""

    def append_feed(table: Table, lines: DataFrame) -> DataFrame:
        file_counts = append_new_files(warehouse, table, lines)
        row_count = warehouse.base(table).read().agg(F.count("*")).scalar()
        load_stats = file_counts.select(F.lit(table.name).alias("table_name"), "*")
        return load_stats.withColumn("table_rows", row_count)

    tasks = [partial(append_feed, *feed) for feed in feeds.items()]
    return union_all(run_concurrently(warehouse.spark, tasks))
