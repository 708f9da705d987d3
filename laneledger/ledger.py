"""The three base tables and the eight reports derived from them."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators import integrity, reports
from laneledger.operators.constraints import constraint_summary
from laneledger.operators.frames import in_weeks, union_all
from laneledger.runtime import materialize
from laneledger.schemas import (
    ACTUAL_COSTS,
    LANE_WEEK_KEY,
    SHIPMENTS,
    WEEKLY_PLAN,
    Table,
)


@dataclass(frozen=True, eq=False)
class Ledger:
    """Shipments, their costs and the weekly plan. Every report is a lazy DataFrame.

    `lane_weeks` and `uncosted` are only set by `precomputed`.
    """

    shipments: DataFrame
    costs: DataFrame
    plan: DataFrame
    lane_weeks: DataFrame | None = None
    uncosted: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.shipments.sparkSession

    @property
    def tables(self) -> dict[Table, DataFrame]:
        return {
            SHIPMENTS: self.shipments,
            ACTUAL_COSTS: self.costs,
            WEEKLY_PLAN: self.plan,
        }

    @cached_property
    def costed(self) -> DataFrame:
        return reports.costed_shipments(self.shipments, self.costs)

    @cached_property
    def detail(self) -> DataFrame:
        return reports.shipment_cost_detail(self.shipments, self.costs)

    @cached_property
    def shipped(self) -> DataFrame:
        """Aggregated actuals for each lane-week with shipments."""
        if self.lane_weeks is None:
            return reports.lane_week_sums(self.detail)
        plan_measures = set(WEEKLY_PLAN.columns) - set(LANE_WEEK_KEY)
        return self.lane_weeks.filter(F.col("shipment_count").isNotNull()).drop(
            *plan_measures
        )

    @cached_property
    def planned(self) -> DataFrame:
        """Plan rows joined to the aggregated actuals for their lane-week."""
        if self.lane_weeks is None:
            return reports.zero_fill_actuals(
                reports.attach_actuals(self.plan, self.shipped)
            )
        return reports.zero_fill_actuals(
            self.lane_weeks.filter(F.col("planned_units").isNotNull())
        )

    @cached_property
    def actuals(self) -> DataFrame:
        return reports.with_lane_ratios(self.shipped)

    @cached_property
    def plan_actual(self) -> DataFrame:
        return reports.lane_week_plan_actual(self.plan, self.actuals)

    @cached_property
    def summary(self) -> DataFrame:
        return reports.weekly_wbr_summary(self.planned)

    @cached_property
    def bridge(self) -> DataFrame:
        return reports.variance_bridge(reports.with_variances(self.planned))

    @cached_property
    def top_drivers(self) -> DataFrame:
        return reports.top_variance_drivers(self.bridge)

    @cached_property
    def missing_costs(self) -> DataFrame:
        if self.uncosted is None:
            return integrity.missing_cost_records(self.shipments, self.costs)
        return self.uncosted

    @cached_property
    def reconciliation_issues(self) -> DataFrame:
        return integrity.cost_reconciliation_issues(self.costs)

    def constraint_summary(self) -> DataFrame:
        """Count nulls, duplicate keys and out-of-range flags in each table."""
        return union_all(
            constraint_summary(df, table) for table, df in self.tables.items()
        )

    def precomputed(self, with_missing_costs: bool = False) -> Ledger:
        """Return a copy with both joins materialized for reuse across reports.

        With `with_missing_costs`, the same shipment-cost join also yields the missing-cost report.
        """
        shipped, uncosted = self.shipped, None
        if with_missing_costs:
            shipped, uncosted = integrity.compute_sums_and_missing_costs(self.detail)
        lane_weeks = self.plan.select(WEEKLY_PLAN.columns).join(
            shipped, LANE_WEEK_KEY, "full"
        )
        return replace(self, lane_weeks=materialize(lane_weeks), uncosted=uncosted)

    def with_costs(self, costs: DataFrame) -> Ledger:
        """Return a ledger with the given costs and the same shipments and plan."""
        return Ledger(self.shipments, costs, self.plan)

    def for_weeks(self, weeks: Collection[date]) -> Ledger:
        """Filter the shipments and plan to `weeks`. The predicate is pushed down to the scans."""
        week_filter = in_weeks(weeks)
        return Ledger(
            self.shipments.filter(week_filter),
            self.costs,
            self.plan.filter(week_filter),
        )

    def register_views(self) -> list[str]:
        """Register the tables and reports as temporary views and return the view names."""
        views = {
            **{table.name: df for table, df in self.tables.items()},
            "shipment_cost_detail": self.detail,
            "lane_week_actuals": self.actuals,
            "lane_week_plan_actual": self.plan_actual,
            "weekly_wbr_summary": self.summary,
            "variance_bridge": self.bridge,
            "top_variance_drivers": self.top_drivers,
            "missing_cost_records": self.missing_costs,
            "cost_reconciliation_issues": self.reconciliation_issues,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)
