"""One row per order: the first clean line, and summaries over orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lanewatch.functions.dates import utc_date
from lanewatch.functions.rounding import round_half_even_exact
from lanewatch.schemas import CLEAN_ORDERS


def first_line_per_order(clean: DataFrame, position: str = "file_row", tie: str = "line_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Each order's clean line with the smallest export position, taken whole.

    Copies share position and id and are interchangeable; the tie column makes
    the pick independent of how the data is split. Lines read from an export have
    no id, and each has a position of its own. Spark trims each order to
    one row before the shuffle (a partial window group limit). With ``by`` an
    order has a first line in each group.
    """
    w = Window.partitionBy(*by, "order_id").orderBy(*[F.col(c).asc() for c in (position, tie) if c in clean.columns])
    return clean.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def project_orders(first_lines_with_ids: DataFrame) -> DataFrame:
    """The cleaned order table: parsed dates as ``yyyy-MM-dd`` text and fixed columns."""
    df = first_lines_with_ids.withColumns({
        "order_date_str": F.date_format(utc_date(F.col("order_ts")), "yyyy-MM-dd"),
        "ship_date_str": F.date_format(utc_date(F.col("ship_ts")), "yyyy-MM-dd"),
    })
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_ORDERS])


def order_summary(orders: DataFrame, lanes: DataFrame) -> DataFrame:
    """Orders, lanes, late percentage (1 place) and mean delay (2 places) over orders."""
    o = orders.agg(F.count(F.lit(1)).alias("orders"),
                   (F.avg("is_delayed") * 100).alias("late"),
                   F.avg("delay_days").alias("delay"))
    n = lanes.agg(F.count(F.lit(1)).alias("lanes"))
    return o.crossJoin(n).select(
        "orders", "lanes",
        round_half_even_exact(F.col("late"), 1).alias("late_pct"),
        round_half_even_exact(F.col("delay"), 2).alias("mean_delay_days"),
    )


def monthly_delay_trend(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_delayed").cast("bigint").alias("late_orders"),
        F.avg("delay_days").alias("avg_delay_days"))
        .select("order_year", "order_month", "orders", "late_orders",
                (F.col("late_orders") * 100.0 / F.col("orders")).alias("late_pct"), "avg_delay_days"))


def late_flag_agreement(orders: DataFrame) -> DataFrame:
    """Cross-count of the source's late flag (null kept) against the derived flag."""
    return orders.groupBy("late_delivery_risk", "is_delayed").agg(F.count(F.lit(1)).alias("orders"))


def ship_date_inconsistencies(first_lines: DataFrame) -> DataFrame:
    """Orders whose timestamps disagree with the reported real shipping days."""
    micros = F.unix_micros("ship_ts") - F.unix_micros("order_ts")
    elapsed = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return (first_lines.select("order_id", "ship_days_real", elapsed.alias("elapsed_days"))
            .where(F.col("elapsed_days").cast("double") != F.col("ship_days_real")))
