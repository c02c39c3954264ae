"""Strict, time-zone independent parsing of export date text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Each accepted format with the whole-text pattern it must match first; the
# pattern enforces digit counts, the parser enforces real dates and times.
_PATTERNS = {
    "M/d/yyyy H:mm": r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$",
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
}


def _parse_one(c: Column, fmt: str) -> Column:
    # The text is read as UTC by appending an explicit offset, so the session
    # time zone does not matter.
    stamped = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(f"{fmt} Z"))
    return F.when(c.rlike(_PATTERNS[fmt]), stamped)


def parse_timestamp(c: Column, formats=("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")) -> Column:
    """First format whose whole-text pattern matches and names a real instant.

    Wall-clock text is read as UTC whatever the session time zone, and a
    nonexistent date or time (Feb 30, month 13, hour 25) gives null.
    """
    return F.coalesce(*[_parse_one(c, f) for f in formats])


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
