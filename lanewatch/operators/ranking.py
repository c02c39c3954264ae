"""Global ranks without a single-partition window.

A range-partitioned sort orders the rows across partitions; a monotonically
increasing id taken right after the sort numbers rows within each partition;
per-partition counts (one row per partition) turn that into a dense rank. The
sorted rows are checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    sorted_ids = (df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_ids.groupBy(part.alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return (sorted_ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + within + 1).cast("int"))
            .drop("_mid", "_part", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int | None, name: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with ranks 1..k; all rows when k is None."""
    if k is None:
        return global_rank(df, order, name)
    picked = df.orderBy(*order).limit(k)
    return picked.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
