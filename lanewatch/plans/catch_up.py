"""Loads exports that waited while loads were missed, month by month, as punctual loads would have done.

All waiting lines are cleaned in one pass, each month with its own medians, first lines and scorecard. The
months' orders are then conformed one after another in a working copy of the stored tables, which shares
their files. Its manifests say which month came last, so a stopped run goes on with the next one. One merge
gives new orders and lanes the values of their first month and the news of their last, so the stored tables are
written once, however many months waited. They take over the result in one step at the end; until then, or
if a key check fails, they stay as they were.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lanewatch.operators import cleaning, constraints, lanes as lane_ops, orders as order_ops, upsert as up
from lanewatch.operators.conform import conform_lanes, conform_orders
from lanewatch.plans.common import warehouse_over
from lanewatch.plans.load import ensure_tables, load_violations, stage_order_merge
from lanewatch.schemas import LANE, ORDER_STORE, ORDER_UPDATE_COLUMNS, STORED_TABLES
from lanewatch.session import run_dir
from lanewatch.sources.tables import read_table
from lanewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def export_month(exported: str = "extracted_at") -> Column:
    """Months since year 0 of an export time in UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(exported) / 86_400_000_000).cast("int"))
    return (F.year(day) * 12 + F.month(day) - 1).alias("month")


def month_end(month: Column) -> Column:
    """The first instant after a month."""
    day = F.make_date(F.floor((month + 1) / 12).cast("int"), (month + 1) % 12 + 1, F.lit(1))
    return F.timestamp_micros(F.unix_date(day).cast("long") * 86_400_000_000)


def stage_months(work: Warehouse, lines: DataFrame) -> dict[str, dict]:
    """Preprocess each month's lines by themselves: the first clean line of its orders, and its lane scorecard."""
    lines = lines.withColumn("month", export_month())
    medians = cleaning.grouped_medians(cleaning.drop_incomplete_lines(lines), "month")
    clean = cleaning.clean_order_lines(lines, medians).lines
    firsts = order_ops.first_line_per_order(clean, by=("month",))
    return {"waiting_lanes": work.stage("waiting_lanes", lane_ops.lane_scorecard(clean, by=("month",))),
            "waiting_orders": work.stage("waiting_orders", firsts.hint("rebalance", "month"), partition_by=["month"])}


def load_month(work: Warehouse, firsts: DataFrame, month: int, base: int) -> None:
    """Add one month's orders, conformed, to those that the merge takes."""
    orders = conform_orders(order_ops.project_orders(firsts.withColumn("supplier_id", F.lit(None).cast("long"))))
    orders = orders.withColumns({"month": F.lit(month), "created_at": month_end(F.lit(month))})
    work.publish({"month_orders": {**work.stage_append("month_orders", orders), "month": month, "base": base}})


def with_stored_lane_ids(orders: DataFrame, lanes: DataFrame) -> DataFrame:
    """Conformed orders with the smallest id that the stored lanes hold for their lane."""
    ids = lanes.groupBy(*LANE).agg(F.min("supplier_id").alias("supplier_id"))
    return orders.drop("supplier_id").join(ids, LANE, "left").fillna(0, "supplier_id")


def merge_months(work: Warehouse) -> None:
    """Merge the lanes and orders of all months; lanes keep their ids, new ones follow month by month."""
    fresh = conform_lanes(work.read("waiting_lanes"), keep=("month",)).withColumn("created_at", month_end(F.col("month")))
    created = F.col("s.created_at")
    lanes = work.stage("lane_scores", up.upsert_lanes_by_label(work.read("lane_scores"), fresh, created, order_col="month"))
    merged_lanes = work.read_staged(lanes)
    linked = with_stored_lane_ids(work.read("month_orders"), merged_lanes)
    orders, merged, buckets = stage_order_merge(work, linked, created, merge=lambda stored, source, run_ts: up.upsert(
        stored, source, ["order_id"], ORDER_UPDATE_COLUMNS, run_ts, order_col="month", schema=ORDER_STORE))
    constraints.assert_no_violations(load_violations(work, merged_lanes, merged, buckets))
    work.publish({"lane_scores": {**lanes, "checked": True}, "detections": {**work.tables()["detections"], "checked": True},
                  "order_store": {**orders, "checked": True, "merged": True}})


def catch_up(wh: Warehouse, lines: DataFrame, work_dir: str) -> dict:
    """Load all lines of ``lines`` by the month of their export; returns the row count of each stored table.

    ``work_dir`` keeps the progress of a run; a run that follows a stopped one must be given the same folder and lines.
    """
    spark = wh.spark
    work = Warehouse(spark, f"{work_dir}/warehouse")
    if not work.version():
        ensure_tables(wh)
        base = wh.version()
        entries = {name: wh.tables()[name] for name in STORED_TABLES} | stage_months(work, lines)
        work.publish({**entries, "waiting_orders": {**entries["waiting_orders"], "month": -1, "base": base}})
    state = work.tables().get("month_orders", work.tables()["waiting_orders"])
    waiting = work.read("waiting_orders")
    months = sorted(r.month for r in waiting.select("month").distinct().collect() if r.month > state["month"])
    for month in months:
        load_month(work, waiting.where(F.col("month") == month).drop("month"), month, state["base"])
        log.info("catch_up: month %d-%02d loaded", month // 12, month % 12 + 1)
    if work.exists("month_orders") and not work.tables()["order_store"].get("merged"):
        merge_months(work)
    done = work.tables()
    if wh.tables()["order_store"] != done["order_store"]:
        wh.publish({name: done[name] for name in STORED_TABLES}, expected_version=state["base"])
    counts = {r.table_name: r.row_count for r in constraints.table_row_counts({n: wh.read(n) for n in STORED_TABLES}).collect()}
    log.info("catch_up: row counts %s", counts)
    return counts


def catch_up_missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored orders after all the folder's order lines were loaded by the month of their export."""
    wh = warehouse_over(spark, data_dir, "catch_up")
    catch_up(wh, read_table(spark, data_dir, "order_lines"), run_dir(spark, "catch_up_work"))
    return wh.read("order_store")
