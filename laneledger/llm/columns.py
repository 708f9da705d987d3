"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a document join key that tolerates duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def once(value: Column) -> Column:
    """Evaluate `value` once per row, regardless of how often it is referenced downstream.

    Spark inlines ordinary expressions into each filter that uses them, but never generators.
    """
    return F.explode(F.array(value))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if that column exists."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.length(text).cast("long")
    return docs.withColumns(updates)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    inline_rows = F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    return spark.range(1, numPartitions=1).select(inline_rows)
