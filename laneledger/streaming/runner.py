"""Streaming query runner with exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from laneledger.runtime import STATE_STORE_SETTINGS, default_settings, run_concurrently
from laneledger.sources.folders import find_paths
from laneledger.sources.warehouse import Warehouse


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    setup_steps: Sequence[Callable[[], object]] = (),
) -> StreamingQuery:
    """Run `setup_steps` concurrently, then call `apply_batch(batch, label)` for every micro-batch.

    With an `interval` such as "10 minutes" the stream keeps running; otherwise it processes the
    available data and stops. Checkpoints are stored in the warehouse. On restart, Spark replays the
    unfinished batch under the same label, and the stored tables skip writes already committed.
    State is stored in RocksDB unless the session configures another state store provider.

    A warehouse supports only one stream, since a second would miss changes made by the first.
    """
    owners = {
        path.name
        for path in find_paths(warehouse.spark, warehouse.path("checkpoints/*"))
    }
    if owners - {name}:
        raise ValueError(
            f"{warehouse.root} already belongs to the stream {min(owners - {name})}."
        )
    run_concurrently(warehouse.spark, setup_steps)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: apply_batch(batch, f"{name}-{batch_id}"))
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration when it starts.
    with default_settings(df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()
