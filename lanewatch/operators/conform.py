"""Coercion of the cleaned tables to the stored schemas.

Orders are coerced leniently (bad numbers become 0) and lanes strictly (a bad
id fails the job), as the load has always done. Both are single projections,
so they fuse into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lanewatch.functions.casting import (
    checked_decimal, cut_text, lenient_decimal, lenient_double, lenient_integer, strict_integer,
)
from lanewatch.schemas import LANE_TEXT_LIMITS, ORDER_STORE, ORDER_TEXT_LIMITS


def _day(df: DataFrame, name: str):
    source = f"{name}_str" if f"{name}_str" in df.columns else name
    text = F.col(source).cast("string")
    if source == name:
        text = F.substring(text, 1, 10)
    return F.try_to_date(text, "yyyy-MM-dd")


def conform_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders in the stored order schema (without ``created_at``)."""
    t = {f.name: f.dataType for f in orders.schema}
    cols = []
    for f in ORDER_STORE:
        n = f.name
        if n == "created_at":
            continue
        if n in ("order_date", "ship_date"):
            cols.append(_day(orders, n).alias(n))
        elif n in ORDER_TEXT_LIMITS:
            cols.append(cut_text(F.col(n), ORDER_TEXT_LIMITS[n]).alias(n))
        elif n in ("order_id", "supplier_id", "quantity"):
            cols.append(lenient_integer(F.col(n), t[n], "bigint").alias(n))
        elif n in ("is_delayed", "late_delivery_risk", "order_year", "order_month"):
            cols.append(lenient_integer(F.col(n), t[n], "int").alias(n))
        elif n in ("ship_days_real", "ship_days_sched"):
            cols.append(lenient_double(F.col(n), t[n]).alias(n))
        else:
            cols.append(lenient_decimal(F.col(n), t[n], f.dataType.precision, f.dataType.scale, n).alias(n))
    return orders.select(*cols)


def conform_lanes(lanes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lane scorecard in the stored lane schema (without ``created_at``); strict. Columns in ``keep`` stay as they are."""
    t = {f.name: f.dataType for f in lanes.schema}
    return lanes.select(
        *keep,
        strict_integer(F.col("supplier_id"), t["supplier_id"], "supplier_id").alias("supplier_id"),
        *[cut_text(F.col(c), n).alias(c) for c, n in LANE_TEXT_LIMITS.items()],
        strict_integer(F.col("total_orders"), t["total_orders"], "total_orders").alias("total_orders"),
        checked_decimal(F.col("avg_delay_days"), 10, 2, "avg_delay_days").alias("avg_delay_days"),
        checked_decimal(F.col("late_rate"), 6, 2, "late_rate").alias("late_rate"),
        checked_decimal(F.col("avg_quantity"), 10, 2, "avg_quantity").alias("avg_quantity"),
    )
