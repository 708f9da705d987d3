"""Parquet input readers. `data_dir` holds one `<name>.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laneledger.ledger import Ledger
from laneledger.schemas import BASE_TABLES, DELIVERED_LINES, ChangeFeed, Extract, Table

# Maximum bytes of Parquet input per micro-batch when processing a backlog.
_BATCH_BYTES = 256 * 2**30


def read_table(
    spark: SparkSession, data_dir: str, table: Table | ChangeFeed | Extract
) -> DataFrame:
    """Read a base table, change feed or extract with its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    """Read the three base tables in `data_dir` as a ledger."""
    return Ledger(*(read_table(spark, data_dir, table) for table in BASE_TABLES))


def read_lines(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the raw CSV lines for one base table."""
    return spark.read.schema(DELIVERED_LINES).parquet(
        f"{data_dir}/{table.feed_name}.parquet"
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read the raw CSV lines for each of the three base tables."""
    return {table: read_lines(spark, data_dir, table) for table in BASE_TABLES}


def read_lines_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw CSV lines for one base table as new Parquet files arrive."""
    return _read_parquet_stream(
        spark, data_dir, table.feed_name, DELIVERED_LINES, files_per_batch
    )


def read_changes_stream(
    spark: SparkSession,
    data_dir: str,
    feed: ChangeFeed,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the records of a change feed as new Parquet files arrive."""
    return _read_parquet_stream(
        spark, data_dir, feed.name, feed.schema, files_per_batch
    )


def _read_parquet_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _BATCH_BYTES)
    # By default Spark skips files over a week older than the newest, which would drop late data.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob, which unlike a plain path may point to a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
