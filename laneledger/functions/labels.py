"""Variance labels for reports, and normalization of free-form statuses and ids."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from laneledger.functions.exact import CENT, as_column, absolute_value

# The five variance driver labels shown in reports, in order of precedence.
MISSING_COST = "Data quality: missing cost record"
RATE_PRESSURE = "Rate pressure"
RATE_FAVORABILITY = "Rate favorability"
VOLUME_ABOVE_PLAN = "Volume above plan"
VOLUME_BELOW_PLAN = "Volume below plan"


def label_by_sign(
    value: Column | str,
    positive: str | None,
    negative: str | None,
    zero: str | None = None,
) -> Column:
    """Choose one of three labels by the sign of `value`. Returns null for a null value."""
    value = as_column(value)
    return F.when(value > 0, positive).when(value < 0, negative).when(value == 0, zero)


def driver_note(
    missing_count: Column | str = "missing_cost_shipments",
    volume_variance: Column | str = "volume_variance",
    rate_variance: Column | str = "rate_variance",
) -> Column:
    """Label the main driver of a lane-week's variance.

    A missing cost takes precedence because it understates the rate. Otherwise the larger absolute
    variance determines the label, with ties going to rate. Rows exactly on plan and rows with null
    variances (no planned units) are labelled "Volume below plan".
    """
    is_rate_driven = absolute_value(rate_variance) >= absolute_value(volume_variance)
    return F.coalesce(
        F.when(as_column(missing_count) > 0, MISSING_COST),
        F.when(
            is_rate_driven,
            label_by_sign(rate_variance, RATE_PRESSURE, RATE_FAVORABILITY),
        ),
        F.when(as_column(volume_variance) > 0, VOLUME_ABOVE_PLAN).otherwise(
            VOLUME_BELOW_PLAN
        ),
    )


def is_rate_pressure() -> Column:
    """Check whether a bridge row has no missing costs and a dominant rate variance of 0.01 or more.

    Spark inlines a variance expression at every reference in a filter, so each is referenced once.
    """
    threshold = F.greatest(absolute_value("volume_variance"), F.lit(CENT))
    return (F.col("missing_cost_shipments") == 0) & (
        F.col("rate_variance") >= threshold
    )


def has_status(invoice_status: Column | str, expected: str) -> Column:
    """Check whether an invoice status is `expected`, ignoring ASCII case and surrounding spaces."""
    return as_column(invoice_status).rlike(rf"(?i)\A *\Q{expected}\E *\z")


def plain_id(identifier: Column | str) -> Column:
    """Normalize an id by keeping only ASCII letters and digits and converting to upper case."""
    alphanumeric = F.regexp_replace(identifier, "[^A-Za-z0-9]+", "")
    return F.translate(alphanumeric, ascii_lowercase, ascii_uppercase)
