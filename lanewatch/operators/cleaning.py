"""Cleaning of raw order lines: shape, drop, impute, fill, parse, derive.

The order of steps matters and is kept: the medians are taken after lines with
missing critical fields are dropped but before lines with bad dates are, so
copies and bad-date lines both count towards them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from lanewatch.functions.dates import parse_timestamp, utc_date
from lanewatch.functions.nulls import is_missing, is_missing_text, present_number
from lanewatch.operators.quantiles import exact_quantiles, grouped_quantiles
from lanewatch.schemas import (
    CRITICAL_COLUMNS, DATE_FORMATS, LABEL_COLUMNS, MEDIAN_COLUMNS, RAW_HEADERS, UNKNOWN,
)

log = logging.getLogger(__name__)


def select_known_headers(raw: DataFrame, headers: dict[str, str] = RAW_HEADERS) -> tuple[DataFrame, list[str]]:
    """Keep the known export headers that exist, in the known order, renamed.

    Returns the shaped frame and the known headers that were absent; absence is
    logged, not an error. Matching is exact and case sensitive.
    """
    present = [h for h in headers if h in raw.columns]
    absent = [h for h in headers if h not in raw.columns]
    if absent:
        log.warning("absent export headers, ignored: %s", absent)
    # By position, as headers that differ only in case would be ambiguous by name.
    numbered = raw.toDF(*[f"_{i}" for i in range(len(raw.columns))])
    return numbered.select([F.col(f"_{raw.columns.index(h)}").alias(headers[h]) for h in present]), absent


def missing_critical(df: DataFrame, columns=CRITICAL_COLUMNS) -> Column:
    """True where any critical field that the frame has is missing."""
    tests = [is_missing(df, c) for c in columns if c in df.columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def drop_incomplete_lines(df: DataFrame, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Lines whose order id, both dates and both day counts are all present."""
    return df.where(~missing_critical(df, columns))


def median_fill_values(kept: DataFrame, columns=MEDIAN_COLUMNS) -> dict[str, float | None]:
    """Exact medians of the present values of each column (null and NaN are missing)."""
    cols = [c for c in columns if c in kept.columns]
    if not cols:
        return {}
    found = exact_quantiles(kept, {c: [0.5] for c in cols})
    return {c: found[(c, 0.5)] for c in cols}


def grouped_medians(kept: DataFrame, group: str, columns=MEDIAN_COLUMNS) -> dict[str, Column]:
    """The medians of :func:`median_fill_values` within each group, as columns that hold those of a line's group."""
    found = grouped_quantiles(kept, {c: [0.5] for c in columns}, F.col(group))
    medians = {c: [(g, v) for (g, name, _), v in found.items() if name == c] for c in columns}
    return {c: F.try_element_at(F.create_map(*[F.lit(x) for pair in pairs for x in pair]), F.col(group)) if pairs
            else F.lit(None).cast("double") for c, pairs in medians.items()}


def impute_medians(df: DataFrame, medians: dict[str, float | Column | None]) -> DataFrame:
    """Fill null and NaN with the given medians; an all-missing column stays null."""
    fills = {}
    for c, m in medians.items():
        value = F.lit(m).cast("double") if m is not None else F.lit(None).cast("double")
        fills[c] = F.when(present_number(F.col(c)), F.col(c).cast("double")).otherwise(value)
    return df.withColumns(fills)


def fill_unknown_labels(df: DataFrame, columns=LABEL_COLUMNS, literal: str = UNKNOWN) -> DataFrame:
    """Missing text labels (null or a missing token) become ``Unknown``; others stay exact."""
    return df.withColumns({c: F.when(is_missing_text(F.col(c)), F.lit(literal)).otherwise(F.col(c))
                           for c in columns if c in df.columns})


def with_parsed_dates(df: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Add ``order_ts`` and ``ship_ts``, null where the text does not parse."""
    return df.withColumns({"order_ts": parse_timestamp(F.col("order_date"), formats),
                           "ship_ts": parse_timestamp(F.col("ship_date"), formats)})


def bad_dates() -> Column:
    return F.col("order_ts").isNull() | F.col("ship_ts").isNull()


def parse_order_dates(df: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Lines whose order and ship dates both parse, with the parsed timestamps."""
    return with_parsed_dates(df, formats).where(~bad_dates())


def derive_delay(df: DataFrame) -> DataFrame:
    """Delay in days (real minus scheduled, negative when early), a late flag, year and month."""
    delay = F.col("ship_days_real") - F.col("ship_days_sched")
    return df.withColumns({
        "delay_days": delay,
        "is_delayed": (delay > 0).cast("int"),
        "order_year": F.year(utc_date(F.col("order_ts"))),
        "order_month": F.month(utc_date(F.col("order_ts"))),
    })


@dataclass
class CleanLines:
    """Clean lines and what the cleaning decided on the way."""
    lines: DataFrame
    medians: dict[str, float | Column | None]


def clean_order_lines(raw: DataFrame, medians: dict[str, float | Column | None] | None = None,
                      formats=DATE_FORMATS) -> CleanLines:
    """Drop, impute, fill, parse and derive, in that order.

    ``medians`` may be given, as when scoring a batch against kept statistics;
    otherwise they are computed exactly over the lines that survive the drop.
    """
    kept = drop_incomplete_lines(raw)
    if medians is None:
        medians = median_fill_values(kept)
    lines = derive_delay(parse_order_dates(fill_unknown_labels(impute_medians(kept, medians)), formats))
    return CleanLines(lines, medians)


def rejection_reason(df: DataFrame, formats=DATE_FORMATS) -> Column:
    """``missing_field``, ``bad_date`` or null for a line that cleaning keeps."""
    parsed_order = parse_timestamp(F.col("order_date"), formats)
    parsed_ship = parse_timestamp(F.col("ship_date"), formats)
    return (F.when(missing_critical(df), F.lit("missing_field"))
            .when(parsed_order.isNull() | parsed_ship.isNull(), F.lit("bad_date")))


def rejected_lines(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Every line cleaning rejects, copies included, with its reason."""
    return (raw.withColumn("reason", rejection_reason(raw, formats))
            .where(F.col("reason").isNotNull()))


def rejection_counts(raw: DataFrame, formats=DATE_FORMATS) -> list[Column]:
    """Aggregates counting lines dropped for missing fields and for bad dates.

    Meant for ``DataFrame.observe`` so the counts come with the job's own pass.
    """
    reason = rejection_reason(raw, formats)
    return [F.count_if(reason == "missing_field").alias("dropped_missing_fields"),
            F.count_if(reason == "bad_date").alias("dropped_bad_dates")]


def exact_copies(raw: DataFrame, key: str = "line_id", position: str = "file_row") -> DataFrame:
    """Sets of two or more identical rows, with their size.

    Rows are grouped by key, position and a 64-bit hash of every column, so the
    shuffle carries three longs per row instead of the whole row; null equals
    null and NaN equals NaN as in any Spark grouping.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns],
                          *[F.col(f"`{c}`").isNull() for c in raw.columns])
    return (raw.groupBy(key, position, row_hash.alias("row_hash")).count()
            .where(F.col("count") > 1)
            .select(F.col(key), F.col(position), F.col("count").alias("copies")))
