"""Shipping lanes: the scorecard, lane ids and views over lanes and time.

A lane is (market, order_region, shipping_mode), compared exactly. The
scorecard has one row per lane. It is stored before it is joined, so that Spark
knows its size in bytes and broadcasts it only when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lanewatch.functions.casting import cut_text
from lanewatch.functions.rounding import round_scaled_half_even
from lanewatch.schemas import LANE, LANE_TEXT_LIMITS
from lanewatch.session import run_dir


def lane_metrics(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Unrounded per-lane line count, mean delay, late share (0-100) and mean quantity."""
    return clean.groupBy(*by, *LANE).agg(
        F.count("order_id").alias("total_orders"),
        F.avg("delay_days").alias("avg_delay_days"),
        (F.avg("is_delayed") * 100).alias("late_rate"),
        F.avg("quantity").alias("avg_quantity"),
    )


def number_lanes(lanes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Lane ids 1..N in ascending code-point order of market, region, mode.

    The window has no partition key on purpose: it runs over the aggregated
    scorecard, one row per lane, never over lines.
    """
    order = Window.partitionBy(*by).orderBy(*[F.col(c).asc_nulls_last() for c in LANE])
    return lanes.withColumn("supplier_id", F.row_number().over(order).cast("bigint"))


def lane_scorecard(clean: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per lane over clean lines: lines, mean delay, late rate and mean quantity to 2 places.

    With ``by`` each group of lines has a scorecard of its own.
    """
    m = lane_metrics(clean, by)
    rounded = m.select(
        *by, *LANE, "total_orders",
        round_scaled_half_even(F.col("avg_delay_days"), 2).alias("avg_delay_days"),
        round_scaled_half_even(F.col("late_rate"), 2).alias("late_rate"),
        round_scaled_half_even(F.col("avg_quantity"), 2).alias("avg_quantity"),
    )
    return number_lanes(rounded, by).select(*by, "supplier_id", *LANE, "total_orders", "avg_delay_days",
                                        "late_rate", "avg_quantity")


def sized_lanes(lanes: DataFrame) -> tuple[DataFrame, int]:
    """Store a lane table in the shared folder; returns the stored table and its row count."""
    path = run_dir(lanes.sparkSession, "lanes")
    lanes.write.parquet(path)
    kept = lanes.sparkSession.read.schema(lanes.schema).parquet(path)
    return kept, kept.count()


def attach_lane_id(lines: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add the ``supplier_id`` of each line's lane (many-to-one, exact labels)."""
    ids = lanes.select("supplier_id", *LANE)
    return lines.join(ids, on=LANE, how="left")


def lane_month_scorecard(clean_with_ids: DataFrame) -> DataFrame:
    """Unrounded lane metrics per order month."""
    return (clean_with_ids.groupBy("supplier_id", "order_year", "order_month").agg(
        F.count("order_id").alias("lines"),
        F.avg("delay_days").alias("avg_delay_days"),
        (F.avg("is_delayed") * 100).alias("late_rate"),
        F.avg("quantity").alias("avg_quantity"),
    ))


def late_rate_rollup(orders: DataFrame) -> DataFrame:
    """Order counts and late percentage overall, per market, per market and region, per lane."""
    g = orders.rollup(*LANE).agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg("is_delayed") * 100).alias("late_pct"),
        F.grouping_id().alias("gid"),
    )
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return g.select(level.cast("int").alias("level"), *LANE, "orders", "late_pct")


def cut_lane_labels(lanes: DataFrame) -> DataFrame:
    return lanes.withColumns({c: cut_text(F.col(c), n) for c, n in LANE_TEXT_LIMITS.items()})


def lane_drift(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Fresh against stored scorecard, lane by lane on exact labels; ids ignored."""
    f = fresh.select(*LANE, F.col("late_rate").cast("double").alias("fresh_late_rate"),
                     F.col("avg_delay_days").cast("double").alias("fresh_avg_delay"),
                     F.lit(True).alias("_fresh"))
    s = stored.select(*LANE, F.col("late_rate").cast("double").alias("stored_late_rate"),
                      F.col("avg_delay_days").cast("double").alias("stored_avg_delay"),
                      F.lit(True).alias("_stored"))
    cond = [f[c].eqNullSafe(s[c]) for c in LANE]
    j = f.join(s, cond, "full_outer")
    status = (F.when(f["_fresh"].isNotNull() & s["_stored"].isNotNull(), "both")
              .when(f["_fresh"].isNotNull(), "new").otherwise("gone"))
    return j.select(
        *[F.coalesce(f[c], s[c]).alias(c) for c in LANE],
        status.alias("status"),
        "stored_late_rate", "fresh_late_rate",
        (F.col("fresh_late_rate") - F.col("stored_late_rate")).alias("late_rate_change"),
        "stored_avg_delay", "fresh_avg_delay",
        (F.col("fresh_avg_delay") - F.col("stored_avg_delay")).alias("avg_delay_change"),
    )


def lane_id_shifts(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids held by both tables that name different lanes (fresh labels cut as stored)."""
    f = cut_lane_labels(fresh).select("supplier_id", *[F.col(c).alias(f"new_{c}") for c in LANE])
    s = stored.select("supplier_id", *[F.col(c).alias(f"stored_{c}") for c in LANE])
    j = s.join(f, "supplier_id", "inner")
    differs = None
    for c in LANE:
        d = ~F.col(f"stored_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    return j.where(differs).select(
        "supplier_id",
        F.col("stored_market"), F.col("stored_order_region").alias("stored_region"),
        F.col("stored_shipping_mode").alias("stored_mode"),
        F.col("new_market"), F.col("new_order_region").alias("new_region"),
        F.col("new_shipping_mode").alias("new_mode"),
    )


def distinct_orders_per_lane(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct orders per lane; lanes themselves are exact."""
    return clean.groupBy(*LANE).agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders_estimate"))


def lane_delay_quantiles(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th delay percentiles per lane (rank error 1/accuracy)."""
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy(*LANE).agg(q.alias("q"))
            .select(*LANE, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
