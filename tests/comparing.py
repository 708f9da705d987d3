"""Helpers for comparing Spark results with plain Python values and with DuckDB."""

from __future__ import annotations

from contextlib import contextmanager
from fractions import Fraction
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from laneledger.operators.frames import cast_decimals_to_double
from laneledger.plans.catalog import get_cross_check_sql
from tests.builders import SCHEMAS

# Tolerances for columns produced by floating-point fits. All other columns must match exactly.
_FITTED_COLUMN_TOLERANCES = {
    **dict.fromkeys(["rate_index", "rate_before", "rate_after"], {"rel": 1e-9}),
    **dict.fromkeys(["slope", "intercept", "r_squared"], {"rel": 1e-9}),
}


def round_half_up(quotient, scale):
    """Round a fraction to `scale` decimal places, with ties rounded away from zero."""
    magnitude = int(abs(quotient) * 10**scale + Fraction(1, 2))
    return Fraction(magnitude if quotient > 0 else -magnitude, 10**scale)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_nulls_first_key)


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(result, statement, data_dir):
    relation = connect_duckdb(data_dir).sql(statement)
    assert result.columns == relation.columns
    expected = [
        tuple(
            (
                pytest.approx(value, **_FITTED_COLUMN_TOLERANCES[name])
                if value and name in _FITTED_COLUMN_TOLERANCES
                else value
            )
            for name, value in zip(result.columns, row)
        )
        for row in sorted(relation.fetchall(), key=_nulls_first_key)
    ]
    assert collect_sorted_rows(result) == expected


def assert_matches_cross_check(result, query_name, data_dir):
    assert_matches_sql(
        cast_decimals_to_double(result), get_cross_check_sql()[query_name], data_dir
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def explained_actions():
    """Capture the formatted plan of each Parquet write, `collect`, `count` and `isEmpty` call."""
    plans = []

    def patch_action(monkeypatch, cls, method_name):
        action = getattr(cls, method_name)

        def capture_plan_and_run(instance, *args, **kwargs):
            df = instance._df if cls is DataFrameWriter else instance
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, capture_plan_and_run)

    with pytest.MonkeyPatch.context() as monkeypatch:
        patch_action(monkeypatch, DataFrameWriter, "parquet")
        for method_name in ("collect", "count", "isEmpty"):
            patch_action(monkeypatch, DataFrame, method_name)
        yield plans
