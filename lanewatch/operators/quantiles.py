"""Exact quantiles of many columns from one scan, without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in a single
aggregation buffer, which breaks on high-cardinality columns at scale. Here the
rows are reduced to a count per column and value in one pass, the counts are
sorted by ranges over all tasks, and the totals of the ranges tell which range
holds a wanted rank. Only those ranges are summed up value by value.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from lanewatch.functions.nulls import present_number
from lanewatch.session import run_dir


def sorted_value_counts(df: DataFrame, columns: list[str], group: Column) -> DataFrame:
    """(column, value, n, range) of the present values, ranges ascending by column and value; written once.

    The columns of each group are counted apart, numbered from the group's number times that of all columns.
    """
    spark = df.sparkSession
    values = [F.struct((group * len(columns) + i).cast("int").alias("column"), F.when(present_number(F.col(c)), F.col(c).cast("double")).alias("value"))
              for i, c in enumerate(columns)]
    counts = (df.select(F.inline(F.array(*values))).where("value is not null")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    path = run_dir(spark, "value_counts")
    counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()).write.parquet(path)
    return spark.read.schema("column int, value double, n long, range int").parquet(path)


def values_at_ranks(counts: DataFrame, wanted: dict[int, set[int]], totals: dict[int, list[tuple[int, int]]]) -> dict:
    """{(column, rank): value} for ranks from 0; ``totals`` has the ascending (range, rows) of each column."""
    hits = {}
    for column, ranks in wanted.items():
        before = 0
        for number, rows in totals[column]:
            for rank in ranks:
                if before <= rank < before + rows:
                    hits.setdefault((column, number), {})[rank - before] = rank
            before += rows
    if not hits:
        return {}
    ranges = counts.where(F.struct("column", "range").isin([F.struct(F.lit(c), F.lit(r)) for c, r in hits]))
    up_to = F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    places = [(F.col("column") == c) & (F.col("range") == r) & (F.col("up_to") > at) & (F.col("up_to") - F.col("n") <= at)
              for (c, r), ranks in hits.items() for at in ranks]
    found = ranges.withColumn("up_to", up_to).where(F.exists(F.array(*places), lambda x: x)).collect()
    return {(row.column, rank): row.value for row in found for at, rank in hits[row.column, row.range].items()
            if row.up_to - row.n <= at < row.up_to}


def exact_quantiles(df: DataFrame, specs: dict[str, list[float]]) -> dict[tuple[str, float], float | None]:
    """Linear-interpolated quantiles, ``v[floor(p (n-1))] .. v[ceil(p (n-1))]``.

    ``specs`` maps a numeric column to the probabilities wanted. Null and NaN
    are not values. Returns ``{(column, p): value}``, None for an empty column.
    """
    found = grouped_quantiles(df, specs, F.lit(0))
    return {(c, p): found.get((0, c, p)) for c in specs for p in specs[c]}


def grouped_quantiles(df: DataFrame, specs: dict[str, list[float]], group: Column) -> dict[tuple[int, str, float], float]:
    """The quantiles of :func:`exact_quantiles` within each group, a whole number from 0; empty columns are absent."""
    names = list(specs)
    counts = sorted_value_counts(df, names, group)
    totals: dict[int, list[tuple[int, int]]] = {}
    for row in counts.groupBy("column", "range").agg(F.sum("n").alias("rows")).orderBy("column", "range").collect():
        totals.setdefault(row.column, []).append((row.range, row.rows))
    places = {(i, p): p * (sum(rows for _, rows in ranges) - 1)
              for i, ranges in totals.items() for p in specs[names[i % len(names)]]}
    wanted: dict[int, set[int]] = {}
    for (i, _), at in places.items():
        wanted.setdefault(i, set()).update((math.floor(at), math.ceil(at)))
    values = values_at_ranks(counts, wanted, totals)

    def between(i: int, at: float) -> float:
        low, high = values[i, math.floor(at)], values[i, math.ceil(at)]
        return low + (at - math.floor(at)) * (high - low) if high != low else low

    return {(i // len(names), names[i % len(names)], p): between(i, at) for (i, p), at in places.items()}
