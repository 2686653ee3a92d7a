"""Missing-value tests, NaN handling and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from acuity.config import MISSING_TOKENS


def clean_double(col) -> Column:
    """Cast to double and turn NaN into NULL, so NaN never counts as a value."""
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def missing_category(col) -> Column:
    """True when a category value is NULL or one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present_category(col) -> Column:
    """The raw category value, or NULL when it counts as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(missing_category(c), F.lit(None).cast("string")).otherwise(c)


def is_missing(col: str, data_type: DataType) -> Column:
    """Missing test for any column: NULL, double NaN, or a missing token."""
    c = F.col(col)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(data_type, StringType):
        return c.isNull() | c.isin(*MISSING_TOKENS)
    return c.isNull()
