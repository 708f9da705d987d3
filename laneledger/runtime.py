"""Session defaults, shared scratch storage, and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Static settings that can only be applied at session creation.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The reports share most of their generated code, so cache the compiled classes across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Keep streaming state on disk instead of on the executors' heaps.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Performance and reliability tuning. These settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    # Let AQE switch from sort-merge to shuffled hash join when every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These tables compress about 10x in Parquet, so file size alone causes oversized broadcasts.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Spark 4.1 can lose a union's partitioning after planning a join on it, and then fails.
    "spark.sql.unionOutputPartitioning": "false",
    **STATE_STORE_SETTINGS,
}

_local_folder_lock = Lock()
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. `settings` and cluster config override them."""
    builder = SparkSession.builder.appName("laneledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
        try:
            for name in unset_keys:
                spark.conf.set(name, settings[name])
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module or package by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory shared by all executors.

    The directory is `spark.checkpoint.dir`. Only a local session may leave it unset, in which case
    a temporary directory is used for the lifetime of the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        with _local_folder_lock:
            root = _get_local_temp_folder().name
    return (
        f"{root.rstrip('/')}/laneledger-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="laneledger-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to Parquet in the scratch directory and read them back.

    This truncates the lineage, survives executor loss, and gives the planner real size statistics.
    """
    return ScratchTable(rows.sparkSession).replace(rows, partition_by)


class ScratchTable:
    """Scratch storage for the state of an iterative job. Only the latest version is retained."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path: str | None = None

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write `rows`, which may derive from the previous version, then delete that version."""
        path = new_scratch_path(self._spark, "step")
        rows.write.parquet(path, partitionBy=partition_by)
        if self._path:
            # Safe to delete: this instance created the directory under a unique name.
            old_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
            old_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                old_path, True
            )
        self._path = path
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block. Lost partitions are recomputed.

    The planner then has real size statistics, and broadcasts the DataFrame only if it is small.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool, so that their Spark jobs share the cluster.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
