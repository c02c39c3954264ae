"""Missing-value tests: null, NaN, or a text token such as ``NA``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from lanewatch.schemas import MISSING_TOKENS


def is_missing_text(c: Column, tokens=MISSING_TOKENS) -> Column:
    """Null or exactly one of the tokens (no trimming, case sensitive)."""
    return c.isNull() | c.isin(list(tokens))


def present_number(c: Column) -> Column:
    """True when a numeric value is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def is_missing(df: DataFrame, name: str, tokens=MISSING_TOKENS) -> Column:
    """Missing test chosen by the column's type."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return is_missing_text(c, tokens)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return ~present_number(c)
    return c.isNull()


def null_tokens(c: Column, tokens=MISSING_TOKENS) -> Column:
    """The text value, or null where it is a missing-value token."""
    return F.when(~c.isin(list(tokens)), c)
