"""The delivery states that an order went through, each with its period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lanewatch.functions.casting import cut_text, lenient_decimal, lenient_integer
from lanewatch.schemas import ORDER_TEXT_LIMITS, ORDER_UPDATE_COLUMNS


def line_states(clean: DataFrame) -> DataFrame:
    """Clean lines as delivery states in the types of the stored orders."""
    kinds = {f.name: f.dataType for f in clean.schema}
    return clean.select(
        "order_id", F.col("extracted_at").alias("known_at"), F.lit(False).alias("stored"), "file_row", "line_id",
        lenient_decimal(F.col("delay_days"), kinds["delay_days"], 10, 2, "delay_days").alias("delay_days"), "is_delayed",
        lenient_integer(F.col("late_delivery_risk"), kinds["late_delivery_risk"], "int").alias("late_delivery_risk"),
        cut_text(F.col("delivery_status"), ORDER_TEXT_LIMITS["delivery_status"]).alias("delivery_status"))


def delivery_history(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """(order_id, version, valid_from, valid_to, delivery columns): one row for each change of an order's state.

    The first state is the stored one, known since the order was created; later
    exports add theirs, each through its first line. Lines exported before are part of the stored
    state. All windows share one shuffle by order id.
    """
    first = stored.select("order_id", F.col("created_at").alias("known_at"), F.lit(True).alias("stored"),
                          F.lit(None).cast("long").alias("file_row"), F.lit(None).cast("long").alias("line_id"), *ORDER_UPDATE_COLUMNS)
    order = Window.partitionBy("order_id")
    states = first.unionByName(line_states(clean)).withColumn("created", F.max(F.when(F.col("stored"), F.col("known_at"))).over(order))
    states = states.where(F.col("stored") | F.col("created").isNull() | (F.col("known_at") > F.col("created")))
    exported = order.orderBy("known_at", "file_row", "line_id")
    states = states.withColumn("before", F.lag("known_at").over(exported)).where("before is null or before < known_at")
    in_time = order.orderBy("known_at")
    states = states.withColumn("state", F.struct(*ORDER_UPDATE_COLUMNS)).withColumn("last_state", F.lag("state").over(in_time))
    changes = states.where("last_state is null or not (state <=> last_state)")
    return changes.select("order_id", F.row_number().over(in_time).alias("version"), F.col("known_at").alias("valid_from"),
                          F.lead("known_at").over(in_time).alias("valid_to"), *ORDER_UPDATE_COLUMNS)
