"""Rounding of doubles to decimal places, halves to even.

Two conventions are in use. Scorecards round the scaled value,
``rint(x * 10**p) / 10**p``, as array libraries do. Run summaries round the
exact binary value of the double to the nearest decimal, as Python's ``round``
does; that needs an exact product, built here from a Veltkamp split so the whole
computation stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_scaled_half_even(c: Column, places: int) -> Column:
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_even_exact(c: Column, places: int) -> Column:
    scale = F.lit(float(10 ** places))
    y = c * scale
    floor_y = F.floor(y).cast("double")
    tie = floor_y + F.lit(0.5)
    # Split c into two halves of 26 bits; each half times the scale is exact.
    split = F.lit(134217729.0) * c
    hi = split - (split - c)
    lo = c - hi
    diff = (hi * scale - tie) + lo * scale
    is_even = F.pmod(floor_y, F.lit(2.0)) == F.lit(0.0)
    rounded = (F.when(diff > 0, floor_y + 1)
               .when(diff < 0, floor_y)
               .when(is_even, floor_y)
               .otherwise(floor_y + 1))
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(1e300))
    return F.when(finite, rounded / scale).otherwise(c)
