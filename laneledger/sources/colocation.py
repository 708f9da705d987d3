"""Bucket shipments and costs so that they can be joined without a shuffle.

This join is the only step in the reports that shuffles shipment-level data. Bucketing both tables
on `shipment_id` incurs that shuffle once, instead of in every subsequent report.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from laneledger.ledger import Ledger
from laneledger.runtime import run_concurrently
from laneledger.schemas import ACTUAL_COSTS, SHIPMENTS, Table
from laneledger.sources.folders import get_safe_output_folder


def colocate(
    ledger: Ledger,
    directory: str,
    buckets: int | None = None,
    prefix: str = "colocated",
) -> Ledger:
    """Return a ledger backed by bucketed copies of the shipment and cost tables.

    The copies are saved in `directory` as catalog tables named `<prefix>_<table>`. Each bucket is
    one file and one join task, so choose `buckets` to target about 1 GB each. The default is the
    session's number of shuffle partitions.
    """
    spark = ledger.spark
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_bucketed(table: Table) -> DataFrame:
        name = f"{prefix}_{table.name}"
        df = ledger.tables[table].repartition(buckets, *table.key)
        writer = (
            df.write.bucketBy(buckets, table.key).format("parquet").mode("overwrite")
        )
        writer.saveAsTable(name, path=get_safe_output_folder(spark, directory, name))
        return spark.table(name)

    bucketed_dfs = run_concurrently(
        spark, [partial(write_bucketed, table) for table in (SHIPMENTS, ACTUAL_COSTS)]
    )
    return Ledger(*bucketed_dfs, ledger.plan)
