"""Apply change feeds (late cost postings, plan revisions) to their base tables.

Entries may be duplicated, incomplete or out of order. Incomplete entries are filtered out and only
the latest entry per key is applied, so duplicates and arrival order do not affect the result.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.operators.frames import semi_join, anti_join
from laneledger.operators.skew import last_per_key
from laneledger.schemas import ChangeFeed

# `merge_action` values: the cumulative effect of merges on a base table row.
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def is_complete(feed: ChangeFeed) -> Column:
    """Return a predicate that is true when all of an entry's required columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in feed.required_columns))


def filter_complete_entries(entries: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return complete entries, including duplicates, without their free-text columns."""
    return entries.filter(is_complete(feed)).select(feed.required_columns)


def incomplete_entries(entries: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return distinct entries that are missing a required value, with all their columns."""
    return entries.filter(~is_complete(feed)).distinct()


def version_order(feed: ChangeFeed) -> Column:
    """Return the struct that orders a key's entries by time, then by ID."""
    return F.struct(feed.time_column, feed.id_column)


def get_latest_entries(entries: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest complete entry for each key."""
    return last_per_key(
        filter_complete_entries(entries, feed), feed.target.key, version_order(feed)
    )


def apply_changes(
    base_df: DataFrame, latest_entries: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the base table with `latest_entries` upserted by key."""
    table = feed.target
    unchanged = anti_join(base_df, latest_entries, table.key)
    return unchanged.select(table.columns).unionByName(
        latest_entries.select(table.columns)
    )


def original_amount(feed: ChangeFeed) -> Column:
    """Return a stored row's amount before any merge, or null if a merge inserted the row."""
    never_merged = F.col(feed.id_column).isNull()
    return F.when(never_merged, F.col(feed.amount_column)).otherwise(
        F.col("original_amount")
    )


def get_pending_upserts(
    target_df: DataFrame, entries: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return the latest entry for each key that is missing or out of date in `target_df`.

    Each row includes its `merge_action`, the `replaced_amount` that it overwrites, and the
    `original_amount` from before any merge. The target table is first filtered to the changed keys,
    so for a small batch of entries it is scanned but not shuffled.
    """
    key = feed.target.key
    latest_entries = get_latest_entries(entries, feed)
    current = semi_join(target_df, latest_entries, key).select(
        *key,
        F.when(F.col(feed.id_column).isNotNull(), version_order(feed)).alias("applied"),
        F.coalesce("merge_action", F.lit(UPDATED)).alias("merge_action"),
        original_amount(feed).alias("original_amount"),
        F.col(feed.amount_column).alias("replaced_amount"),
    )
    return (
        latest_entries.join(current, key, "left")
        .filter(F.col("applied").isNull() | (version_order(feed) > F.col("applied")))
        .fillna({"merge_action": INSERTED})
        .drop("applied")
    )
