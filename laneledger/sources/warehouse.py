"""Versioned Parquet tables with atomic, crash-safe writes.

Each write goes to a new numbered subdirectory and is committed by Spark's `_SUCCESS` marker, so
readers never see partial writes. A labelled write is skipped if that label is already committed,
which makes reruns and replayed micro-batches idempotent. Upserts are merge-on-read: they store only
the changed rows, so their cost does not grow with the table.

A table supports one writer at a time. Committed writes are never modified or deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from laneledger import schemas
from laneledger.ledger import Ledger
from laneledger.operators.frames import anti_join
from laneledger.operators.skew import last_per_key
from laneledger.runtime import new_scratch_path, run_concurrently
from laneledger.schemas import ChangeFeed, Table
from laneledger.sources.folders import find_paths

# A table with more live writes than this is compacted to keep reads fast.
MAX_LIVE_WRITES = 100

_REPLACE = "replace"
_APPEND = "append"
_UPSERT = "upsert"
_WRITE_NUMBER = "write_number"


def _cast_to_field_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"


class _Write(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{self.number:08d}.{self.kind}.{self.label}".rstrip(".")

    @classmethod
    def of(cls, folder: str) -> _Write:
        number, kind, *label = folder.split(".", 2)
        return cls(int(number), kind, "".join(label))


def _writes_since_last_replace(writes: list[_Write]) -> list[_Write]:
    start = max(
        (i for i, write in enumerate(writes) if write.kind == _REPLACE), default=0
    )
    return writes[start:]


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table with a declared schema. Writes may omit `optional` columns, which are read as null.

    With `by_week`, the table is partitioned by `week_start` to enable partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    optional: frozenset[str] = frozenset()
    by_week: bool = False

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(df, _REPLACE, label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` and return the written rows. Its keys must not already be in the table."""
        return self._write(df, _APPEND, label)

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert `df` by key and return the written rows."""
        return self._write(df, _UPSERT, label)

    def exists(self, before: str | None = None) -> bool:
        """Return whether any write is committed, optionally prior to the one labelled `before`."""
        return bool(self._live_writes(before))

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(write.label == label for write in self._finished_writes())

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max((write.number for write in self._finished_writes()), default=0)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to the write labelled `before`."""
        writes = self._live_writes(before)
        upserts = [write for write in writes if write.kind == _UPSERT]
        base_df = self._scan([write for write in writes if write.kind != _UPSERT])
        if not upserts:
            return base_df
        latest_df = updates_df = self._scan(upserts, **{_WRITE_NUMBER: schemas.COUNT})
        if len(upserts) > 1:
            latest_df = last_per_key(updates_df, self.key, _WRITE_NUMBER)
        merged_df = anti_join(base_df, updates_df, self.key).unionByName(
            latest_df.drop(_WRITE_NUMBER)
        )
        return merged_df.select(self.schema.names)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single write, so that reads need no merge."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return superseded directories, safe to delete once all jobs and micro-batches finish."""
        obsolete = set(self._finished_writes()).difference(self._live_writes())
        return [f"{self.path}/{write.folder}" for write in sorted(obsolete)]

    def _write(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        committed = self._finished_writes()
        matching = [
            write
            for write in committed
            if label and (write.kind, write.label) == (kind, label)
        ]
        if matching:
            return self._scan(matching)
        write = _Write(committed[-1].number + 1 if committed else 1, kind, label)
        missing_columns = self.optional.difference(df.columns)
        cast_exprs = [
            _cast_to_field_sql(f.name, f)
            for f in self.schema
            if f.name not in missing_columns
        ]
        df = df.selectExpr(*cast_exprs, f"{write.number}L AS {_WRITE_NUMBER}")
        writer = df.write
        if self.by_week:
            writer = df.hint("rebalance", "week_start").write.partitionBy("week_start")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{write.folder}", mode="overwrite")
        if len(_writes_since_last_replace([*committed, write])) > MAX_LIVE_WRITES:
            self.compact()
        return self._scan([write])

    def _scan(self, writes: Sequence[_Write], **extra_columns: DataType) -> DataFrame:
        schema = schemas.struct(self.schema, **extra_columns)
        if not writes:
            null_exprs = [_cast_to_field_sql("NULL", field) for field in schema]
            return self.spark.range(0).limit(0).selectExpr(null_exprs)
        # This option allows partition discovery across multiple root directories.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", self.by_week
        )
        return reader.parquet(*[f"{self.path}/{w.folder}" for w in writes]).select(
            schema.names
        )

    def _live_writes(self, before: str | None = None) -> list[_Write]:
        prior_writes = takewhile(
            lambda write: write.label != before, self._finished_writes()
        )
        return _writes_since_last_replace(list(prior_writes))

    def _finished_writes(self) -> list[_Write]:
        markers = find_paths(self.spark, f"{self.path}/[0-9]*/_SUCCESS")
        return sorted(_Write.of(marker.parent.name) for marker in markers)


class Warehouse:
    """A directory of stored tables. `root` defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, schema: StructType, key: Sequence[str], by_week: bool = False
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema, key, by_week=by_week)

    def base(self, table: Table) -> StoredTable:
        """Return a base table, with optional audit columns for each row's source line or change."""
        schema = schemas.struct(table.schema, schemas.DELIVERED_LINES)
        for feed in schemas.CHANGE_FEEDS:
            if feed.target is table:
                schema = schemas.struct(
                    schema,
                    **{
                        feed.id_column: schemas.COUNT,
                        feed.time_column: schemas.TIMESTAMP,
                    },
                    merge_action=schemas.TEXT,
                    original_amount=schemas.MONEY,
                    replaced_amount=schemas.MONEY,
                )
        audit_columns = frozenset(schema.names).difference(table.columns)
        return StoredTable(
            self.spark, self.path(table.name), schema, table.key, audit_columns
        )

    def rejected_lines(self, table: Table) -> StoredTable:
        """Return the quarantine table for a base table's rejected lines."""
        return self.table(
            f"quarantine/{table.name}", schemas.REJECTED_LINES, ["line_id"]
        )

    def incomplete_entries(self, feed: ChangeFeed) -> StoredTable:
        """Return the quarantine table for a change feed's incomplete records."""
        return self.table(f"quarantine/{feed.name}", feed.schema, [feed.id_column])

    def bridge(self) -> StoredTable:
        """Return the variance bridge table, which the streams update per lane-week."""
        return self.table(
            "variance_bridge",
            schemas.STORED_BRIDGE,
            schemas.LANE_WEEK_KEY,
            by_week=True,
        )

    def summary(self) -> StoredTable:
        """Return the weekly summary table."""
        return self.table("weekly_wbr_summary", schemas.SUMMARY, ["week_start"])

    def ledger(self) -> Ledger:
        """Return a ledger of the current snapshots of the three base tables."""
        return Ledger(
            *(self.base(t).read().select(t.columns) for t in schemas.BASE_TABLES)
        )

    def seed(self, tables: Mapping[Table, DataFrame]) -> None:
        """Initialize each of the given base tables that does not exist yet."""
        targets = {table: self.base(table) for table in tables}
        missing_tables = [table for table in tables if not targets[table].exists()]
        steps = [
            partial(targets[table].replace, tables[table]) for table in missing_tables
        ]
        run_concurrently(self.spark, steps)
