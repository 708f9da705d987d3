"""Validate raw CSV fields against their column types.

Spark's casts are too lenient for financial data (they accept spaces, exponents and one-digit
months), so a field must match its regex before its cast is trusted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from laneledger.schemas import FLAG, ON_TIME_FLAGS

# Line rejection reasons, in order of precedence.
FIELD_COUNT = "field_count"
MISSING_VALUE = "missing_value"
BAD_TYPE = "bad_type"
BAD_FLAG = "bad_flag"
DUPLICATE_KEY = "duplicate_key"

# Accepted formats. Anchored with \z because $ would also match before a trailing newline.
_INTEGER = r"\A-?[0-9]{1,12}\z"
_DECIMAL = r"\A-?[0-9]{1,12}(?:\.[0-9]+)?\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_malformed(text: Column, kind: DataType) -> Column:
    """Check whether `text` is invalid for data type `kind`. String columns accept any value."""
    if isinstance(kind, DateType):
        return ~text.rlike(_DATE) | text.try_cast("date").isNull()
    if isinstance(kind, DecimalType):
        return ~text.rlike(_DECIMAL)
    if isinstance(kind, IntegralType):
        return ~text.rlike(_INTEGER)
    return F.lit(False)


def is_bad_flag(text: Column, kind: DataType) -> Column:
    """Check whether well-formed `text` belongs to a flag column and is neither 0 nor 1."""
    return ~text.try_cast("long").isin(*ON_TIME_FLAGS) if kind == FLAG else F.lit(False)
