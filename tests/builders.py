"""Builders for test rows, DataFrames and Parquet data directories."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from laneledger import Ledger
from laneledger.schemas import BASE_TABLES, CHANGE_FEEDS, DELIVERED_LINES, LANE_CAPACITY

SCHEMAS = {
    **{
        table.name: table.schema
        for table in (*BASE_TABLES, *CHANGE_FEEDS, LANE_CAPACITY)
    },
    **{table.feed_name: DELIVERED_LINES for table in BASE_TABLES},
}


def week(offset):
    """Return the date `offset` weeks after the first Monday of 2025."""
    return date(2025, 1, 6) + timedelta(weeks=offset)


def timestamp_at(days):
    """Return the timestamp `days` days after the start of week 0."""
    return datetime(2025, 1, 6) + timedelta(days=days)


def money(amount):
    return None if amount is None else Decimal(str(amount))


def shipment(shipment_id, units=10, **changes):
    return {
        "shipment_id": shipment_id,
        "week_start": week(0),
        "region": "North",
        "lane": "A->B",
        "origin_fc": "A",
        "destination_fc": "B",
        "carrier": "Haulier",
        "ship_mode": "Road",
        "units": units,
        "planned_transit_days": 2,
        "actual_transit_days": 2,
        "on_time_flag": 1,
        **changes,
    }


def cost(shipment_id, total, **changes):
    return {
        "shipment_id": shipment_id,
        "linehaul_cost": money(total),
        "fuel_surcharge": money(0),
        "accessorial_cost": money(0),
        "total_cost": money(total),
        "invoice_status": "Closed",
        **changes,
    }


def plan_row(units, budget, **changes):
    return {
        "week_start": week(0),
        "region": "North",
        "lane": "A->B",
        "planned_units": units,
        "planned_cost": money(budget),
        "forecast_cost_per_unit": money("9.99"),
        **changes,
    }


def posting(posting_id, days, shipment_id, total, **changes):
    return {
        "posting_id": posting_id,
        "posted_at": timestamp_at(days),
        **cost(shipment_id, total),
        "remark": None,
        **changes,
    }


def revision(revision_id, days, budget, **changes):
    return {
        "revision_id": revision_id,
        "issued_at": timestamp_at(days),
        **plan_row(1, budget, **changes),
    }


def commitment(commitment_id, units, **changes):
    return {
        "commitment_id": commitment_id,
        "week_start": week(0),
        "region": "North",
        "lane": "A->B",
        "carrier": "Haulier",
        "committed_units": units,
        **changes,
    }


def make_csv_lines(raw_lines, file_name="first.csv", first_id=1, days=0):
    """Build the line records for one CSV file: a header followed by `raw_lines`."""
    return [
        {
            "line_id": first_id + index,
            "file_name": file_name,
            "line_no": index + 1,
            "received_at": timestamp_at(days),
            "raw_line": raw_line,
        }
        for index, raw_line in enumerate(["header", *raw_lines])
    ]


def as_line(row):
    return ",".join(map(str, row.values()))


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def make_ledger(spark, shipments=(), costs=(), plan=()):
    tables = zip(BASE_TABLES, (shipments, costs, plan))
    return Ledger(*(make_dataframe(spark, table.name, rows) for table, rows in tables))


def billed(spark, bills, plan=()):
    """Build a ledger from (units, total, shipment overrides) tuples. A None total omits the cost."""
    shipments = [
        shipment(f"s{n}", units, **overrides)
        for n, (units, _, overrides) in enumerate(bills)
    ]
    costs = [
        cost(f"s{n}", total)
        for n, (_, total, _) in enumerate(bills)
        if total is not None
    ]
    return make_ledger(spark, shipments, costs, plan)


def append_parquet_file(data_dir, name, rows):
    """Append `rows` to a table in `data_dir` as a new Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark skips names with a leading underscore, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(name, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir, **tables):
    """Write all tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)
