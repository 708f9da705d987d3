"""Small general-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of `df` use sort-merge, which can spill, instead of a broadcast.

    Spark estimates size from the compressed files and the fraction of columns read, and ignores
    exploded rows. It can therefore mistake millions of rows for a table small enough to broadcast.
    """
    return df.hint("merge")


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have a matching key in `right`."""
    return left.join(right.select(*join_keys), list(join_keys), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have no matching key in `right`."""
    return left.join(right.select(*join_keys), list(join_keys), "left_anti")


def columns_or_nulls(
    df: DataFrame, names: Sequence[str], schema: StructType
) -> list[Column]:
    """Return the named columns, substituting nulls typed from `schema` for any not in `df`."""
    existing_columns = set(df.columns)
    return [
        (
            F.col(name)
            if name in existing_columns
            else F.lit(None).cast(schema[name].dataType).alias(name)
        )
        for name in names
    ]


def explode_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return a generator column that emits one row with the name of each true condition."""
    names = F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    return F.explode(F.array_compact(names))


def collect_distinct_weeks(df: DataFrame) -> list[date]:
    """Collect the sorted distinct weeks. The result is bounded by date range, not data volume."""
    return sorted(
        row.week_start for row in df.select("week_start").distinct().collect()
    )


def in_weeks(weeks: Iterable[date]) -> Column:
    """Return a predicate that checks whether `week_start` is in `weeks`."""
    date_literals = ", ".join(f"DATE'{week.isoformat()}'" for week in weeks)
    return F.expr(f"week_start IN ({date_literals})") if date_literals else F.lit(False)


def truncate_to_week(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(column), "week")


def lookup_shipments_by_id(
    shipments: DataFrame, ids: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the shipments whose `shipment_id` is in `ids`, along with their weeks.

    Only the ID and week columns need a full scan. Other columns are read only for matching weeks.
    """
    weeks = collect_distinct_weeks(semi_join(shipments, ids, ["shipment_id"]))
    return semi_join(shipments.filter(in_weeks(weeks)), ids, ["shipment_id"]), weeks


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double for use in charts and data frames."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
