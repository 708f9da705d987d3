"""Not-null, unique key and domain constraint checks for typed tables.

Spark enforces no constraints on files, and a duplicate cost key would silently double a shipment's
units. Use these checks to validate tables that bypassed the loaders.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.exact import sum_columns
from laneledger.operators.frames import explode_true_conditions
from laneledger.schemas import FLAG, ON_TIME_FLAGS, Table


def required_value_violations(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the key and `column_name` of every null in `columns`."""
    null_checks = {name: F.col(name).isNull() for name in columns}
    incomplete = df.filter(reduce(or_, null_checks.values()))
    return incomplete.select(
        *key, explode_true_conditions(null_checks).alias("column_name")
    )


def duplicate_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def domain_violations(
    df: DataFrame, column: str, allowed: Collection[object]
) -> DataFrame:
    """Return rows whose `column` value is not in `allowed`. Nulls are not violations."""
    return df.filter(~F.col(column).isin(*allowed))


def constraint_summary(df: DataFrame, table: Table) -> DataFrame:
    """Summarize a base table's row count and violation counts in one row, using a single scan."""

    def count_violations(conditions: Iterable[Column]) -> Column:
        return sum(map(F.count_if, conditions), F.lit(0).cast("long"))

    flags = [F.col(field.name) for field in table.schema if field.dataType == FLAG]
    counts_by_key = df.groupBy(F.struct(*table.key)).agg(
        F.count("*").alias("row_count"),
        count_violations(F.col(name).isNull() for name in table.columns).alias(
            "missing_values"
        ),
        (F.count("*") > 1).cast("long").alias("duplicate_keys"),
        count_violations(~flag.isin(*ON_TIME_FLAGS) for flag in flags).alias(
            "bad_flags"
        ),
    )
    totals = sum_columns("row_count", "missing_values", "duplicate_keys", "bad_flags")
    return counts_by_key.agg(F.lit(table.name).alias("table_name"), *totals)
