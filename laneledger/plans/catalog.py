"""Declaring named queries, and finding them by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

from laneledger.operators.frames import cast_decimals_to_double

Query = Callable[..., DataFrame]

TOPICS = (
    "review",
    "intake",
    "integrity",
    "insights",
    "changes",
    "rates",
    "streams",
    "estimates",
    "extracts",
)

_query_registry: dict[str, Query] = {}


def query(build: Query) -> Query:
    """Declare a named query. Its amounts are computed exactly and returned as doubles."""

    @wraps(build)
    def run(*args: object, **kwargs: object) -> DataFrame:
        return cast_decimals_to_double(build(*args, **kwargs))

    _query_registry[build.__name__] = run
    return run


def get_named_queries() -> dict[str, Query]:
    """Every named query."""
    for topic in TOPICS:
        import_module(f"{__package__}.{topic}")
    return dict(_query_registry)


def get_cross_check_sql() -> dict[str, str]:
    """The DuckDB statement of each named query whose result SQL can state."""
    statements = {
        name: getattr(import_module(f"{run.__module__}_sql"), name.upper(), None)
        for name, run in get_named_queries().items()
        if find_spec(f"{run.__module__}_sql")
    }
    return {name: statement for name, statement in statements.items() if statement}
