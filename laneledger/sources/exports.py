"""Export reports for downstream consumers.

An export is a named subdirectory of part files, and each CSV part has a header. Reading the parts
in filename order preserves the report's row order, so no report is coalesced to a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laneledger.runtime import run_concurrently
from laneledger.sources.folders import get_safe_output_folder

# Write strings losslessly: preserve whitespace, double quotes, and write null as an empty field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without a custom `nullValue`, the CSV reader also parses quoted empty strings as null.
NULL_SENTINEL = "\0null\0"

# Multiline CSV is not splittable, so each part file must be read by a single task.
MAX_ROWS_PER_FILE = 500_000


def export_csv(report: DataFrame, directory: str, name: str) -> DataFrame:
    """Overwrite the export `name` with `report` as CSV, and read it back."""
    path = get_safe_output_folder(report.sparkSession, directory, name)
    session_limit = int(
        report.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    max_rows = (
        session_limit if 0 < session_limit < MAX_ROWS_PER_FILE else MAX_ROWS_PER_FILE
    )
    report.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=max_rows
    ).csv(path)
    return read_export(report.sparkSession, path, report.schema)


def export_parquet(report: DataFrame, directory: str, name: str) -> DataFrame:
    """Like `export_csv`, but write Parquet for downstream programs."""
    path = get_safe_output_folder(report.sparkSession, directory, name)
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def export_text(lines_df: DataFrame, directory: str, name: str) -> None:
    """Overwrite the export `name` with a single column of text."""
    lines_df.write.mode("overwrite").text(
        get_safe_output_folder(lines_df.sparkSession, directory, name)
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, restoring the original values exactly."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, nullValue=NULL_SENTINEL, mode="FAILFAST"
    )


def export_reports(
    reports: Mapping[str, DataFrame], directory: str
) -> dict[str, DataFrame]:
    """Export the reports to CSV concurrently, each in a subdirectory named after it."""
    spark = next(iter(reports.values())).sparkSession
    steps = [partial(export_csv, df, directory, name) for name, df in reports.items()]
    return dict(zip(reports, run_concurrently(spark, steps)))
