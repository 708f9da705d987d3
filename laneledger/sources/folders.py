"""Directory helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# Filename prefixes of the data and metadata files that Spark writes to an output directory.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".")


def find_paths(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    """Return the files and directories that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    )
    return [PurePosixPath(status.getPath().toString()) for status in statuses]


def get_safe_output_folder(spark: SparkSession, directory: str, name: str) -> str:
    """Return `directory/name` after checking that it contains nothing but Spark output.

    Overwrite mode deletes the whole directory, so this guards against losing unrelated files.
    """
    folder = f"{directory}/{name}"
    for path in find_paths(spark, f"{folder}/*"):
        if not path.name.startswith(_SPARK_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"Not overwriting {folder}, because it also holds {path.name}."
            )
    return folder
