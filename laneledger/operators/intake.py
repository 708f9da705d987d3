"""Parse raw CSV lines into typed rows and report validation failures.

Fields map to columns by position. Unless the input already has a `fields` column, as quoted records
do, lines are split on every comma, with no quote handling or trimming. A line is *valid* if it has
the expected field count and every field is non-empty and valid for its column type. The first valid
line received for each key is *accepted*.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from laneledger.functions.fields import (
    BAD_FLAG,
    BAD_TYPE,
    DUPLICATE_KEY,
    FIELD_COUNT,
    MISSING_VALUE,
    is_bad_flag,
    is_malformed,
)
from laneledger.operators.frames import (
    explode_true_conditions,
    hint_sort_merge_join,
    anti_join,
)
from laneledger.operators.skew import first_per_key
from laneledger.schemas import DELIVERED_LINES, REJECTED_LINES, TEXT, Table


def _split_fields(lines: DataFrame) -> DataFrame:
    """Drop header lines and split the remaining lines into a `fields` array.

    The split is wrapped in a single-element explode. As a plain column, Spark would inline it into
    downstream filters and re-evaluate it for every field they check.
    """
    fields = F.col("fields") if "fields" in lines.columns else F.split("raw_line", ",")
    return lines.filter(F.col("line_no") != 1).withColumn(
        "fields", F.explode(F.array(fields))
    )


def _raw_field(table: Table, column: str) -> Column:
    return F.get("fields", table.columns.index(column))


def _non_string_fields(table: Table) -> list[StructField]:
    return [field for field in table.schema if field.dataType != TEXT]


def _any_field_fails(
    table: Table, is_invalid: Callable[[Column, DataType], Column]
) -> Column:
    checks = (
        is_invalid(_raw_field(table, field.name), field.dataType)
        for field in _non_string_fields(table)
    )
    return reduce(or_, checks)


def _has_all_fields(table: Table) -> Column:
    return F.array_size("fields").eqNullSafe(len(table.columns))


def _rejection_reason(table: Table) -> Column:
    """Return the first validation failure for a split line, or null if the line is valid."""
    return (
        F.when(~_has_all_fields(table), FIELD_COUNT)
        .when(F.array_contains("fields", ""), MISSING_VALUE)
        .when(_any_field_fails(table, is_malformed), BAD_TYPE)
        .when(_any_field_fails(table, is_bad_flag), BAD_FLAG)
    )


def _key_fields(table: Table) -> Column:
    return F.array(*[_raw_field(table, name) for name in table.key])


def _table_name(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def parse_valid_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse valid lines into the typed columns of `table`. Keys are not deduplicated."""
    typed_columns = [
        _raw_field(table, field.name)
        .try_cast(field.dataType.simpleString())
        .alias(field.name)
        for field in table.schema
    ]
    return (
        _split_fields(lines)
        .filter(_rejection_reason(table).isNull())
        .select(*typed_columns, *DELIVERED_LINES.names)
    )


def get_accepted_lines(
    lines: DataFrame, table: Table, lineage_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return the first valid line for each key as a typed row, including its `lineage_columns`.

    Validation runs before deduplication, so an invalid line never displaces a valid one.
    """
    valid_lines = parse_valid_lines(lines, table).select(
        *table.columns, *lineage_columns
    )
    return first_per_key(valid_lines, table.key, "line_id")


def get_accepted_line_ids(lines: DataFrame, table: Table) -> DataFrame:
    """Return only the key and `line_id` of accepted lines, which is much cheaper than full rows."""
    return (
        parse_valid_lines(lines, table)
        .groupBy(table.key)
        .agg(F.min("line_id").alias("line_id"))
    )


def rejected_lines(lines: DataFrame, table: Table, accepted: DataFrame) -> DataFrame:
    """Return each raw data line whose `line_id` is not in `accepted`, with its rejection reason.

    The anti join guarantees that every data line is either accepted or rejected. Joining on the
    unique `line_id` avoids skew from heavily duplicated keys.
    """
    rejected = _split_fields(
        anti_join(lines, hint_sort_merge_join(accepted), ["line_id"])
    )
    reason = F.coalesce(_rejection_reason(table), F.lit(DUPLICATE_KEY)).alias("reason")
    return rejected.select("*", _table_name(table), reason).select(REJECTED_LINES.names)


def empty_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Return one row per empty field, for lines with the expected field count."""
    is_empty = {name: _raw_field(table, name) == "" for name in table.columns}
    return (
        _split_fields(lines)
        .filter(_has_all_fields(table) & F.array_contains("fields", ""))
        .select(
            _table_name(table),
            "line_id",
            "file_name",
            F.array_join(_key_fields(table), ",").alias("record_key"),
            explode_true_conditions(is_empty).alias("column_name"),
        )
    )


def repeated_keys(lines: DataFrame, table: Table) -> DataFrame:
    """Find duplicate keys. `version_count` is 1 for exact duplicates and higher for conflicts."""
    versions = (
        _split_fields(lines)
        .filter(_has_all_fields(table) & ~F.array_contains(_key_fields(table), ""))
        .groupBy(F.array_join(_key_fields(table), ",").alias("record_key"), "raw_line")
        .agg(
            F.count("*").alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    key_stats = versions.groupBy("record_key").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
    )
    return key_stats.filter(F.col("row_count") > 1).select(_table_name(table), "*")


def unfit_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Return one row per non-empty field that fails its type check or is an out-of-range flag."""

    def get_validation_error(field: StructField) -> Column:
        raw_value = _raw_field(table, field.name)
        return (
            F.when(raw_value == "", None)
            .when(is_malformed(raw_value, field.dataType), BAD_TYPE)
            .when(is_bad_flag(raw_value, field.dataType), BAD_FLAG)
        )

    validation_results = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            _raw_field(table, field.name).alias("field_value"),
            get_validation_error(field).alias("problem"),
        )
        for field in _non_string_fields(table)
    ]
    return (
        _split_fields(lines)
        .filter(_has_all_fields(table) & _rejection_reason(table).isNotNull())
        .select(_table_name(table), "line_id", F.inline(F.array(*validation_results)))
        .filter(F.col("problem").isNotNull())
    )
