"""Helpers for handling data skew on keys such as lane, carrier or ID.

Most operators aggregate before shuffling and need no skew handling. These helpers cover the other
cases: joining rows to group-level aggregates, and ordered processing within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.runtime import materialize

# Groups above this row count are treated as skewed and never processed in a single task.
GROUP_ROW_LIMIT = 50_000

# Aggregates for skewed groups are broadcast up to this size; larger ones use a salted join.
BROADCAST_BYTES = 32 * 2**20
_FIGURE_BYTES = 128
_SALTS = 1024


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the minimum `order_by` per key, pre-aggregating before the shuffle."""
    return _pick_per_key(rows, key, F.min_by, order_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the maximum `order_by` per key, pre-aggregating before the shuffle."""
    return _pick_per_key(rows, key, F.max_by, order_by)


def _pick_per_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_fn: Callable[..., Column],
    order_by: Column | str,
) -> DataFrame:
    value_struct = F.struct(*[name for name in rows.columns if name not in key])
    return (
        rows.groupBy(*key)
        .agg(agg_fn(value_struct, order_by).alias("_row"))
        .select(*key, "_row.*")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` on potentially skewed `keys` to a computed lookup with one row per key.

    Spark broadcasts the lookup if it is small at runtime, and otherwise splits the skewed
    partitions of `rows`. Splitting requires both sides to come directly from a shuffle, so the
    lookup is rebalanced instead of reusing the partitioning from its aggregation.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


@dataclass(frozen=True)
class SkewedGroups:
    """Groups that are too large to process in a single task."""

    keys: list[str]
    members: DataFrame
    fits_broadcast: bool

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_limit: int
    ) -> SkewedGroups | None:
        """Return the groups with more than `row_limit` rows, or None if there are none."""
        group_counts = rows.groupBy(*keys).count()
        skewed_keys = materialize(
            group_counts.filter(F.col("count") > row_limit).drop("count")
        )
        row_bytes = F.octet_length(F.concat_ws("", *keys)) + _FIGURE_BYTES
        total_bytes = skewed_keys.agg(F.sum(row_bytes)).first()[0]
        return (
            cls(list(keys), skewed_keys, total_bytes <= BROADCAST_BYTES)
            if total_bytes
            else None
        )

    def join(self, rows: DataFrame, stats: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to small per-group `stats`, using a broadcast or salting to avoid skew."""
        if self.fits_broadcast:
            return rows.join(F.broadcast(stats), self.keys, how)
        salted_rows = rows.withColumn(
            "_salt", F.pmod(F.hash(*rows.columns), F.lit(_SALTS))
        )
        salted_stats = stats.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
        )
        return salted_rows.join(salted_stats, [*self.keys, "_salt"], how).drop("_salt")


def apply_by_group_size(
    rows: DataFrame,
    heavy: SkewedGroups | None,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame, SkewedGroups], DataFrame],
) -> DataFrame:
    """Apply a cheap transform to regular groups and its distributed equivalent to skewed ones."""
    if heavy is None:
        return transform_regular(rows)
    skew_flags = heavy.members.withColumn("heavy", F.lit(True))
    flagged = heavy.join(rows, skew_flags, "left").fillna({"heavy": False})
    materialized = materialize(flagged, partition_by="heavy")
    regular, skewed = (
        materialized.filter(F.col("heavy") == flag).drop("heavy")
        for flag in (False, True)
    )
    return transform_regular(regular).unionByName(transform_skewed(skewed, heavy))
