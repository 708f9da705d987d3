"""Audit trail of shipment cost versions (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from laneledger.operators.changes import filter_complete_entries
from laneledger.operators.ordering import with_row_numbers
from laneledger.operators.skew import GROUP_ROW_LIMIT, SkewedGroups, apply_by_group_size
from laneledger.schemas import LATE_COSTS

# Both columns are null on the initially loaded cost row, so it sorts first.
_OLDEST_FIRST = ["valid_from", "posting_id"]

_VERSIONS_PER_STRETCH = 1000


def cost_version_history(
    costs: DataFrame, postings: DataFrame, group_limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Return one row per cost version, with its validity interval and cost change.

    The initially loaded row is version 1, and each distinct complete posting adds a version.
    Shipment IDs with more than `group_limit` postings are split across tasks to mitigate skew.
    """
    complete_postings = filter_complete_entries(postings, LATE_COSTS).withColumnRenamed(
        "posted_at", "valid_from"
    )
    cost_columns = ["shipment_id", "total_cost", "invoice_status"]
    versions = costs.select(cost_columns).unionByName(
        complete_postings.select(*cost_columns, *_OLDEST_FIRST).distinct(),
        allowMissingColumns=True,
    )
    skewed_groups = SkewedGroups.find(complete_postings, ["shipment_id"], group_limit)
    return apply_by_group_size(
        versions, skewed_groups, _link_versions, _link_versions_in_chunks
    ).select(
        "shipment_id",
        "version",
        "posting_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "total_cost",
        "invoice_status",
        "cost_change",
    )


def _with_valid_to_and_cost_change(
    versions: DataFrame, window: WindowSpec
) -> DataFrame:
    return versions.withColumns(
        {
            "valid_to": F.lead("valid_from").over(window),
            "cost_change": F.col("total_cost") - F.lag("total_cost").over(window),
        }
    )


def _link_versions(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("shipment_id").orderBy(*_OLDEST_FIRST)
    numbered = versions.withColumn("version", F.row_number().over(window).cast("long"))
    return _with_valid_to_and_cost_change(numbered, window)


def _link_versions_in_chunks(versions: DataFrame, heavy: SkewedGroups) -> DataFrame:
    """Number the versions of skewed keys with a distributed sort, then link them in chunks.

    Boundary rows are copied into the adjacent chunk for lead/lag, and the copies are then dropped.
    """
    numbered = with_row_numbers(
        versions.orderBy("shipment_id", *_OLDEST_FIRST), "position"
    )
    first_positions = numbered.groupBy("shipment_id").agg(
        F.min("position").alias("first_position")
    )
    chunk_id, prev_row_chunk_id, next_row_chunk_id = (
        F.floor((F.col("version") + offset) / _VERSIONS_PER_STRETCH)
        for offset in (0, -1, 1)
    )
    chunked = (
        heavy.join(numbered, first_positions)
        .withColumn("version", F.col("position") - F.col("first_position") + 1)
        .withColumn(
            "stretch", F.explode(F.sequence(prev_row_chunk_id, next_row_chunk_id))
        )
    )
    window = Window.partitionBy("shipment_id", "stretch").orderBy("version")
    linked = _with_valid_to_and_cost_change(chunked, window)
    return linked.filter(F.col("stretch") == chunk_id).drop(
        "stretch", "position", "first_position"
    )
