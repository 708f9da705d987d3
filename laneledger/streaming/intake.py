"""Ingest streamed CSV lines into the base tables, using the same rules as the batch loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.operators.frames import semi_join, anti_join, union_all
from laneledger.operators.intake import (
    get_accepted_line_ids,
    get_accepted_lines,
    rejected_lines,
)
from laneledger.runtime import measured, run_concurrently
from laneledger.schemas import DELIVERED_LINES, Table
from laneledger.sources.warehouse import Warehouse


class IngestResult(NamedTuple):
    """The rows that a micro-batch wrote to a base table, and the existing rows they replaced."""

    accepted: DataFrame
    displaced: DataFrame


def ingest_batch(
    warehouse: Warehouse, table: Table, lines_df: DataFrame, label: str
) -> IngestResult:
    """Write the accepted lines of a micro-batch and quarantine the rest.

    Deduplication keeps the lowest `line_id` per key, regardless of arrival order. An out-of-order
    line can therefore replace an existing row, which is then quarantined; stored rows retain their
    source line for this purpose. A redelivered line only overwrites itself.
    """
    target = warehouse.base(table)
    existing_df = target.read(before=label)
    candidates_df = get_accepted_lines(lines_df, table, DELIVERED_LINES.names)
    displaced_df = existing_df.limit(0)
    if not target.exists(before=label):
        accepted_df = target.append(
            _sort_for_data_skipping(candidates_df, table), label
        )
    else:
        incoming_keys_df = get_accepted_line_ids(lines_df, table)
        in_key_range_df = existing_df.filter(
            _within_range(table.key[0], incoming_keys_df.select(table.key[0]))
        )
        existing_keys_df = in_key_range_df.select(
            *table.key, F.col("line_id").alias("held_line_id")
        )
        with measured(
            existing_keys_df.join(incoming_keys_df, table.key)
        ) as conflicts_df:
            update_keys_df = conflicts_df.filter(
                F.col("line_id") <= F.col("held_line_id")
            )
            inserts_df = anti_join(candidates_df, conflicts_df, table.key)
            accepted_df = target.append(
                _sort_for_data_skipping(inserts_df, table), label
            )
            if not update_keys_df.isEmpty():
                updates_df = target.upsert(
                    semi_join(candidates_df, update_keys_df, table.key), label
                )
                accepted_df = accepted_df.unionByName(updates_df)
                in_id_range_df = existing_df.filter(
                    _within_range("line_id", update_keys_df.select("held_line_id"))
                )
                displaced_table = warehouse.table(
                    f"displaced/{table.name}", target.schema, table.key
                )
                displaced_df = displaced_table.replace(
                    semi_join(in_id_range_df, updates_df, table.key), label
                )
    all_lines_df = lines_df.unionByName(displaced_df.select(DELIVERED_LINES.names))
    warehouse.rejected_lines(table).upsert(
        rejected_lines(all_lines_df, table, accepted_df), label
    )
    return IngestResult(accepted_df, displaced_df)


def _sort_for_data_skipping(df: DataFrame, table: Table) -> DataFrame:
    """Sort within partitions by week (if present) and key, so lookups can skip most row groups."""
    week_columns = [name for name in table.columns if name == "week_start"]
    return df.sortWithinPartitions(*week_columns, *table.key)


def _within_range(column: str, values_df: DataFrame) -> Column:
    """Build a predicate that `column` is between the min and max of single-column `values_df`."""
    min_value, max_value = values_df.agg(
        F.min(values_df[0]), F.max(values_df[0])
    ).first()
    return F.col(column).between(F.lit(min_value), F.lit(max_value))


def union_feeds(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the feeds into one stream, so tables derived from all of them have a single writer."""
    return union_all(
        lines_df.withColumn("table_name", F.lit(table.name))
        for table, lines_df in feeds.items()
    )


def ingest_all_tables(
    warehouse: Warehouse, tables: Iterable[Table], batch_df: DataFrame, label: str
) -> list[IngestResult]:
    """Split a micro-batch from `union_feeds` by table and ingest the tables concurrently."""

    def ingest_table(table: Table) -> IngestResult:
        lines_df = batch_df.filter(F.col("table_name") == table.name).drop("table_name")
        return ingest_batch(warehouse, table, lines_df, label)

    return run_concurrently(
        warehouse.spark, [partial(ingest_table, table) for table in tables]
    )
