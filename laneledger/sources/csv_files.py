"""CSV readers: fail-fast parsing for trusted files, and raw records for validating the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators.ordering import with_row_numbers
from laneledger.operators.skew import join_lookup
from laneledger.runtime import materialize
from laneledger.schemas import (
    ACTUAL_COSTS,
    DELIVERED_LINES,
    SHIPMENTS,
    TEXT,
    WEEKLY_PLAN,
    Table,
    struct,
)
from laneledger.sources.exports import NULL_SENTINEL

# Quotes are escaped by doubling. An empty field is null if unquoted, and an empty string if quoted.
_QUOTE_OPTIONS = {"escape": '"', "nullValue": NULL_SENTINEL}


def read_csv_table(
    spark: SparkSession, path: str, table: Table, multi_line: bool = False
) -> DataFrame:
    """Read trusted CSV files as a base table, mapping columns by position and skipping headers.

    Values with line breaks require `multi_line`, which limits each file to a single task.
    A malformed value fails the first job that reads its column. To quarantine such lines instead,
    use the load jobs.
    """
    reader = spark.read.options(
        **_QUOTE_OPTIONS, header=True, multiLine=multi_line, mode="FAILFAST"
    )
    return reader.csv(path, table.schema, dateFormat="yyyy-MM-dd")


def read_shipments(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read trusted shipment CSV files."""
    return read_csv_table(spark, path, SHIPMENTS, multi_line)


def read_actual_costs(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read trusted cost CSV files."""
    return read_csv_table(spark, path, ACTUAL_COSTS, multi_line)


def read_weekly_plan(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read trusted plan CSV files."""
    return read_csv_table(spark, path, WEEKLY_PLAN, multi_line)


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the unquoted CSV files at `path` as numbered raw lines for the load jobs.

    Delivery order is file modification time, then path. Large files are read and numbered in
    parallel. `line_id` restarts at 1 on each call. Across calls, a line is identified by its
    `line_key`, a hash of its file path, line number and text, so files may be appended to or
    replaced.
    """
    return _with_line_metadata(
        spark.read.text(path).withColumnRenamed("value", "raw_line")
    )


def read_quoted_records(
    spark: SparkSession, path: str, table: Table, has_line_ids: bool = False
) -> DataFrame:
    """Like `read_delivered_lines`, but support quoted values and add the parsed `fields`.

    Quoted values may contain commas, line breaks and doubled quotes, so a record may span lines and
    each file is read by one task. Blank lines are skipped. With `has_line_ids`, each record starts
    with an extra field holding its unique `line_id`, and gets a negative id if that is missing or
    invalid. `fields` is null for such records and for those with the wrong field count.
    """
    columns = ["own_id"] * has_line_ids + table.columns
    schema = struct(**dict.fromkeys([*columns, "misfit"], TEXT))
    reader = spark.read.options(
        **_QUOTE_OPTIONS, multiLine=True, columnNameOfCorruptRecord="misfit"
    )
    values = F.array(*[F.coalesce(name, F.lit("")) for name in columns])
    quoted = F.transform(
        values, lambda text: F.format_string('"%s"', _escape_quotes(text))
    )
    records_df = reader.csv(path, schema).select(
        F.coalesce("misfit", F.array_join(quoted, ",")).alias("raw_line"),
        F.col("misfit").isNull().alias("fits"),
        values.alias("fields"),
    )
    is_well_formed = F.col("fits")
    fields = F.col("fields")
    line_id = F.col("line_id")
    numbered_df = _with_line_metadata(records_df)
    if has_line_ids:
        source_id = fields[0].try_cast("long")
        is_well_formed = is_well_formed & (source_id >= 0)
        fields = F.slice(fields, 2, len(table.columns))
        line_id = F.when(source_id >= 0, source_id).otherwise(-line_id)
        numbered_df = numbered_df.drop("line_key")
    return numbered_df.withColumns(
        {"line_id": line_id, "fields": F.when(is_well_formed, fields)}
    ).drop("fits")


def _escape_quotes(text: Column) -> Column:
    return F.replace(text, F.lit('"'), F.lit('""'))


def _with_line_metadata(df: DataFrame) -> DataFrame:
    """Add source file metadata and line numbers. `df` must come directly from a file scan."""
    with_metadata_df = df.select(
        "*",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place_in_split"),
    )
    sorted_df = with_metadata_df.orderBy(
        "received_at", "file_name", "split_start", "place_in_split"
    )
    numbered_df = with_row_numbers(
        sorted_df.drop("split_start", "place_in_split"), "line_id"
    )
    header_ids_df = materialize(
        numbered_df.groupBy("file_name").agg(F.min("line_id").alias("header_id"))
    )
    lines_df = join_lookup(numbered_df, header_ids_df, ["file_name"]).withColumn(
        "line_no", F.col("line_id") - F.col("header_id") + 1
    )
    digest = F.unhex(F.md5(F.concat_ws("\n", "file_name", "line_no", "raw_line")))
    extra_columns = df.drop("raw_line").columns
    return lines_df.select(
        *DELIVERED_LINES.names, digest.alias("line_key"), *extra_columns
    )
