"""Upsert a change feed into its stored base table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from laneledger.operators.changes import (
    KEPT,
    incomplete_entries,
    original_amount,
    get_pending_upserts,
)
from laneledger.runtime import run_concurrently
from laneledger.schemas import ChangeFeed
from laneledger.sources.warehouse import Warehouse


def merge_entries(
    warehouse: Warehouse, feed: ChangeFeed, entries: DataFrame, label: str = ""
) -> DataFrame:
    """Upsert the latest entry per key and quarantine incomplete entries. Returns the changed rows.

    Each stored row tracks its source entry and is only overwritten by a newer one, so the merge is
    idempotent and batches can be applied in any order.
    """
    target = warehouse.base(feed.target)
    quarantine = warehouse.incomplete_entries(feed)
    changed, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: target.upsert(
                get_pending_upserts(target.read(), entries, feed), label
            ),
            lambda: quarantine.upsert(incomplete_entries(entries, feed), label),
        ],
    )
    return changed


def read_merged_table(warehouse: Warehouse, feed: ChangeFeed) -> DataFrame:
    """Read the base table with each row's cumulative `merge_action` and `original_amount`."""
    target_df = warehouse.base(feed.target).read()
    defaults = {"merge_action": KEPT}
    return target_df.fillna(defaults).withColumn(
        "original_amount", original_amount(feed)
    )
