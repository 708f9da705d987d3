"""Ranks, row numbers and running totals that never send a whole table or group through one task."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laneledger.functions.exact import coalesce_zero
from laneledger.runtime import materialize

SortOrder = Sequence[Column | str]

_SAMPLES_PER_RANGE = 20


def lane_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by lane, region and any extra `partition_cols`.

    Lane comes before region because Spark sorts faster when the first key decides the comparison.
    """
    return Window.partitionBy("lane", "region", *partition_cols)


def shuffle_and_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort an expensive DataFrame without computing it twice.

    A global sort scans its input twice, first to sample it. Adding a shuffle lets both scans read
    the shuffle output instead of recomputing the input.
    """
    return df.hint("rebalance").orderBy(*order_by)


def top_k(df: DataFrame, order_by: SortOrder, k: int, rank_col: str) -> DataFrame:
    """Return the top `k` rows by `order_by`, ranked from 1. Each task emits only its top `k`."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn(rank_col, rank.cast("long"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark pushes the limit below the shuffle (for `k` up to 1000), so a skewed group shuffles at
    most `k` rows per task. This requires filtering directly on the row number, before the cast.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("long"))


def with_row_numbers(
    sorted_df: DataFrame,
    name: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to sorted rows without another shuffle.

    `materialize_fn` writes the rows to Parquet unchanged and reads them back. Each row number is
    the row's position within its file plus the row count of all preceding files.
    """
    blocks = materialize_fn(sorted_df).withColumns(
        {
            "_block": F.col("_metadata.file_name"),
            "_place": F.col("_metadata.row_index") + 1,
        }
    )
    partition_id = F.regexp_extract("_block", r"^part-(\d+)", 1).cast("long")
    with_offsets = _with_block_offsets(
        blocks, F.lit(1), [partition_id, F.length("_block"), "_block"]
    )
    return with_offsets.select(
        *sorted_df.columns, (F.col("_earlier") + F.col("_place")).alias(name)
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, name: str
) -> DataFrame:
    """Add the inclusive running total of `value_col`. `order_by` must define a total order.

    Rows are range-partitioned and each partition is summed independently. The partitions are
    materialized first because Spark samples their boundaries, which would change on recomputation.
    """
    blocks = materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    return _running_total_by_blocks(
        blocks, max(len(blocks.inputFiles()), 1), order_by, value_col, name
    )


def with_running_total_by_key(
    df: DataFrame, key_col: str, value_col: str, name: str
) -> DataFrame:
    """Add a running total to already materialized rows, ordered by a unique string `key_col`.

    Unlike `with_running_total`, this needs one shuffle and no write. Range boundaries are sampled
    by key hash, so they are deterministic. Only a few keys per partition are collected.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_modulus = 1 + df.count() // (num_partitions * _SAMPLES_PER_RANGE)
    samples = (
        df.select(key_col).filter(F.xxhash64(key_col) % sample_modulus == 0).collect()
    )
    bounds = json.dumps(
        sorted(value for (value,) in samples)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        bound = F.get(F.from_json(F.lit(bounds), "array<string>"), index + step - 1)
        return F.when(bound <= F.col(key_col), index + step).otherwise(index)

    steps = F.lit([2**power for power in reversed(range(num_partitions.bit_length()))])
    blocks = df.withColumn("_block", F.aggregate(steps, F.lit(0), binary_search_step))
    return _running_total_by_blocks(blocks, num_partitions, [key_col], value_col, name)


def _running_total_by_blocks(
    blocks: DataFrame,
    num_partitions: int,
    order_by: SortOrder,
    value_col: str,
    name: str,
) -> DataFrame:
    # Hash partitioning so few block IDs would give some tasks several blocks and others none.
    partitioned = _with_block_offsets(
        blocks, F.col(value_col), ["_block"]
    ).repartitionById(num_partitions, "_block")
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_earlier") + F.sum(value_col).over(running_window)
    return partitioned.select(*blocks.drop("_block").columns, total.alias(name))


def _with_block_offsets(
    blocks: DataFrame, value: Column, order_by: SortOrder
) -> DataFrame:
    """Add `_earlier`, the sum over all preceding blocks. Broadcasts one row per partition."""
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = blocks.groupBy("_block").agg(F.sum(value).alias("_subtotal"))
    offsets = subtotals.select(
        "_block",
        coalesce_zero(F.sum("_subtotal").over(preceding_window)).alias("_earlier"),
    )
    return blocks.join(F.broadcast(offsets), "_block")
