"""Declared schemas and keys of the tables, feeds and stored reports.

A *lane* is an origin-to-destination pair within a region, and a *lane-week* is one lane in one
reporting week. Monetary amounts are always decimals, and schemas are never inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COUNT = LongType()
FLAG = IntegerType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 4)

# Sums and ratios use the maximum decimal precision to avoid overflow.
TOTAL = DecimalType(38, 2)
UNIT_COST = DecimalType(38, 4)
PERCENT = DecimalType(38, 1)

LANE_KEY = ["region", "lane"]
LANE_WEEK_KEY = ["week_start", "region", "lane"]
ROUTE_KEY = ["region", "lane", "ship_mode"]
COST_COMPONENTS = ["linehaul_cost", "fuel_surcharge", "accessorial_cost"]
ON_TIME_FLAGS = (0, 1)


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A base table definition. Every column is required, and `key` is the primary key."""

    name: str
    feed_name: str
    key: list[str]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


SHIPMENTS = Table(
    name="shipments",
    feed_name="shipment_csv",
    key=["shipment_id"],
    schema=struct(
        shipment_id=TEXT,
        week_start=DATE,
        region=TEXT,
        lane=TEXT,
        origin_fc=TEXT,
        destination_fc=TEXT,
        carrier=TEXT,
        ship_mode=TEXT,
        units=COUNT,
        planned_transit_days=COUNT,
        actual_transit_days=COUNT,
        on_time_flag=FLAG,
    ),
)

ACTUAL_COSTS = Table(
    name="actual_costs",
    feed_name="cost_csv",
    key=["shipment_id"],
    schema=struct(
        shipment_id=TEXT,
        linehaul_cost=MONEY,
        fuel_surcharge=MONEY,
        accessorial_cost=MONEY,
        total_cost=MONEY,
        invoice_status=TEXT,
    ),
)

WEEKLY_PLAN = Table(
    name="weekly_plan",
    feed_name="plan_csv",
    key=LANE_WEEK_KEY,
    schema=struct(
        week_start=DATE,
        region=TEXT,
        lane=TEXT,
        planned_units=COUNT,
        planned_cost=MONEY,
        forecast_cost_per_unit=RATE,
    ),
)

BASE_TABLES = (SHIPMENTS, ACTUAL_COSTS, WEEKLY_PLAN)

# One row per line of a delivered CSV file. `line_id` increases in delivery order, and the line
# with `line_no` 1 is the header.
DELIVERED_LINES = struct(
    line_id=COUNT, file_name=TEXT, line_no=COUNT, received_at=TIMESTAMP, raw_line=TEXT
)

REJECTED_LINES = struct(
    table_name=TEXT,
    line_id=COUNT,
    file_name=TEXT,
    line_no=COUNT,
    reason=TEXT,
    raw_line=TEXT,
)


@dataclass(frozen=True, eq=False)
class ChangeFeed:
    """Full-row upserts for `target`. The latest timestamp per key wins, then the highest id."""

    name: str
    target: Table
    id_column: str
    time_column: str
    amount_column: str
    schema: StructType

    @property
    def required_columns(self) -> list[str]:
        return [self.id_column, self.time_column, *self.target.columns]


LATE_COSTS = ChangeFeed(
    name="late_costs",
    target=ACTUAL_COSTS,
    id_column="posting_id",
    time_column="posted_at",
    amount_column="total_cost",
    schema=struct(
        struct(posting_id=COUNT, posted_at=TIMESTAMP), ACTUAL_COSTS.schema, remark=TEXT
    ),
)

PLAN_REVISIONS = ChangeFeed(
    name="plan_revisions",
    target=WEEKLY_PLAN,
    id_column="revision_id",
    time_column="issued_at",
    amount_column="planned_cost",
    schema=struct(struct(revision_id=COUNT, issued_at=TIMESTAMP), WEEKLY_PLAN.schema),
)

CHANGE_FEEDS = (LATE_COSTS, PLAN_REVISIONS)


@dataclass(frozen=True, eq=False)
class Extract:
    """A read-only table owned by an external system. Its columns are nullable."""

    name: str
    schema: StructType


# Committed capacity per carrier and lane-week. Rows are additive; null units mean unconfirmed.
LANE_CAPACITY = Extract(
    name="lane_capacity",
    schema=struct(
        commitment_id=COUNT,
        week_start=DATE,
        region=TEXT,
        lane=TEXT,
        carrier=TEXT,
        committed_units=COUNT,
    ),
)

SUMMARY = struct(
    week_start=DATE,
    actual_units=COUNT,
    planned_units=COUNT,
    unit_variance=COUNT,
    actual_cost=TOTAL,
    planned_cost=TOTAL,
    cost_variance=TOTAL,
    cost_variance_pct=PERCENT,
    actual_cost_per_unit=UNIT_COST,
    plan_cost_per_unit=UNIT_COST,
    shipment_count=COUNT,
    on_time_rate_pct=PERCENT,
    missing_cost_shipments=COUNT,
    prior_week_actual_cost=TOTAL,
    prior_week_cost_change=TOTAL,
)

BRIDGE = struct(
    week_start=DATE,
    region=TEXT,
    lane=TEXT,
    planned_units=COUNT,
    actual_units=COUNT,
    unit_variance=COUNT,
    planned_cost=MONEY,
    actual_cost=TOTAL,
    total_variance=TOTAL,
    plan_cost_per_unit=UNIT_COST,
    actual_cost_per_unit=UNIT_COST,
    volume_variance=TOTAL,
    rate_variance=TOTAL,
    missing_cost_shipments=COUNT,
)

# The stored bridge also includes the two counts needed to derive the weekly summary.
STORED_BRIDGE = struct(BRIDGE, shipment_count=COUNT, on_time_shipments=COUNT)
