"""Coercion to the stored types.

Lenient casts turn null, NaN or junk into 0 as the load job did; strict casts
fail the job. Decimal casts round half away from zero and fail on overflow in
both modes, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def _as_double(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c.try_cast("double")
    return c.cast("double")


def lenient_double(c: Column, dtype: T.DataType) -> Column:
    d = _as_double(c, dtype)
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def lenient_integer(c: Column, dtype: T.DataType, to: str = "bigint") -> Column:
    """Whole part of the value (toward zero); null, NaN and junk give 0."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast(to), F.lit(0).cast(to))
    d = lenient_double(c, dtype)
    return F.coalesce(d.try_cast(to), F.lit(0).cast(to))


def checked_decimal(c: Column, precision: int, scale: int, name: str) -> Column:
    """Decimal rounded half away from zero; null stays null, overflow fails the job."""
    return _checked_decimal(c.cast("double"), precision, scale, name)


def _checked_decimal(d: Column, precision: int, scale: int, name: str) -> Column:
    casted = d.try_cast(T.DecimalType(precision, scale))
    return F.when(d.isNotNull() & casted.isNull(),
                  F.raise_error(F.concat(F.lit(f"{name}: value too large for decimal({precision},{scale}): "),
                                         d.cast("string")))
                  ).otherwise(casted).cast(T.DecimalType(precision, scale))


def lenient_decimal(c: Column, dtype: T.DataType, precision: int, scale: int, name: str) -> Column:
    return _checked_decimal(lenient_double(c, dtype), precision, scale, name)


def strict_integer(c: Column, dtype: T.DataType, name: str) -> Column:
    """The value as bigint; null, NaN or a fraction fails the job."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(c.isNull(), F.raise_error(F.lit(f"{name}: missing integer"))).otherwise(c.cast("bigint"))
    d = _as_double(c, dtype)
    bad = d.isNull() | F.isnan(d) | (d != F.floor(d)) | d.try_cast("bigint").isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "),
                                              F.coalesce(c.cast("string"), F.lit("null"))))
                  ).otherwise(d.cast("bigint"))


def cut_text(c: Column, limit: int) -> Column:
    """First ``limit`` characters; empty or null becomes null."""
    return F.nullif(F.substring(c.cast("string"), 1, limit), F.lit(""))
