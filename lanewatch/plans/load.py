"""Loading: conform the cleaned tables and merge them into the stored tables.

The merge is a full outer join per table. Stored orders are split into ranges
of order ids, and a load reads, merges, checks and writes only those that its
orders fall into. Lanes merge before orders, the key checks run on the staged
versions, and both tables are published in one manifest step, so a failed or
stopped load leaves the stored tables whole and a repeated load changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lanewatch.operators import constraints, conform, lanes as lane_ops, upsert as up
from lanewatch.operators.cleaning import clean_order_lines
from lanewatch.operators.history import delivery_history
from lanewatch.plans.common import DEFAULT_RUN_TS, warehouse_over
from lanewatch.plans.preprocess import LANES_OUTPUT, ORDERS_OUTPUT, preprocess, run_preprocess
from lanewatch.schemas import (
    CLEAN_LANES, CLEAN_ORDERS, LANE, LANE_SCORES, LANE_UPDATE_COLUMNS, ORDER_STORE, ORDER_UPDATE_COLUMNS,
    STORED_TABLES,
)
from lanewatch.session import run_dir
from lanewatch.sources.csv import read_clean_csv
from lanewatch.sources.tables import read_table
from lanewatch.sources.warehouse import BUCKET_SPAN, Warehouse, bucket_of, touched_buckets

log = logging.getLogger(__name__)


def ensure_tables(wh: Warehouse, schemas=STORED_TABLES) -> list[str]:
    """Create each absent table empty with its fixed schema; existing ones are untouched."""
    spark = wh.spark
    created = {name: wh.stage(name, spark.createDataFrame([], schema))
               for name, schema in schemas.items() if not wh.exists(name)}
    if created:
        wh.publish(created)
    return sorted(created)


def describe_tables(wh: Warehouse, names=tuple(STORED_TABLES)) -> DataFrame:
    rows = [(name, f.name, i + 1, f.dataType.simpleString())
            for name in names for i, f in enumerate(wh.read(name).schema)]
    return wh.spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def merge_lanes(stored: DataFrame, fresh_lanes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return up.upsert(stored, conform.conform_lanes(fresh_lanes), ["supplier_id"], LANE_UPDATE_COLUMNS,
                     run_ts, schema=LANE_SCORES)


def merge_orders(stored: DataFrame, clean_orders: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return up.upsert(stored, conform.conform_orders(clean_orders), ["order_id"], ORDER_UPDATE_COLUMNS,
                     run_ts, schema=ORDER_STORE)


def stage_order_merge(wh: Warehouse, clean_orders: DataFrame, run_ts: dt.datetime | Column,
                      span: int = BUCKET_SPAN, merge=merge_orders) -> tuple[dict, DataFrame, list[int] | None]:
    """Merge cleaned orders into the buckets of ``order_store`` that they fall into.

    Returns the staged table, its buckets written anew, and their numbers. A table that is not split yet is split
    by its first merge, which writes all of it; the numbers are then None.
    """
    stored = wh.tables()["order_store"]
    if "parts" not in stored:
        staged = wh.stage_buckets(merge(wh.read("order_store"), clean_orders, run_ts), "order_store", "order_id", span)
        return staged, wh.read_staged(staged), None
    buckets = touched_buckets(clean_orders, "order_id", stored["span"])
    merged = merge(wh.read("order_store", buckets), clean_orders, run_ts)
    staged = wh.stage_buckets(merged, "order_store", "order_id", stored["span"])
    return wh.replaced("order_store", staged, buckets), wh.read_staged(staged), buckets


def load_violations(wh: Warehouse, lanes: DataFrame, merged: DataFrame, buckets: list[int] | None) -> DataFrame:
    """Key violations of the tables after a merge.

    Where an earlier load has checked all three tables, only the buckets written anew and the detections that
    point into them can break a key. Otherwise everything is checked.
    """
    detections = wh.read("detections")
    checked = all(wh.tables()[name].get("checked") for name in STORED_TABLES)
    if buckets is None:
        return constraints.store_violations(lanes, merged, detections)
    if not checked:
        untouched = [int(b) for b in wh.tables()["order_store"]["parts"] if int(b) not in set(buckets)]
        return constraints.store_violations(lanes, merged.unionByName(wh.read("order_store", untouched)), detections)
    span = wh.tables()["order_store"]["span"]
    return constraints.merge_violations(lanes, merged, detections.where(bucket_of("order_id", span).isin(buckets)))


def load_frames(wh: Warehouse, lanes_src: DataFrame, orders_src: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS,
                span: int = BUCKET_SPAN) -> dict:
    """Merge cleaned lanes and orders, check and publish them; returns the row count of each stored table."""
    ensure_tables(wh)
    base = wh.version()
    staged_lanes = wh.stage("lane_scores", merge_lanes(wh.read("lane_scores"), lanes_src, run_ts))
    staged_orders, merged, buckets = stage_order_merge(wh, orders_src, run_ts, span)
    constraints.assert_no_violations(load_violations(wh, wh.read_staged(staged_lanes), merged, buckets))
    log.info("load: %s buckets of order_store written, %d in all", "all" if buckets is None else len(buckets),
             len(staged_orders["parts"]))
    wh.publish({"lane_scores": {**staged_lanes, "checked": True}, "order_store": {**staged_orders, "checked": True},
                "detections": {**wh.tables()["detections"], "checked": True}}, expected_version=base)
    counts = {r.table_name: r.row_count for r in constraints.table_row_counts(
        {n: wh.read(n) for n in STORED_TABLES}).collect()}
    log.info("load: row counts %s", counts)
    return counts


def load_cleaned(wh: Warehouse, clean_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, span: int = BUCKET_SPAN) -> dict:
    """The load job over cleaned CSV outputs; returns the row count of each stored table."""
    return load_frames(wh, read_clean_csv(wh.spark, f"{clean_dir}/{LANES_OUTPUT}", CLEAN_LANES),
                       read_clean_csv(wh.spark, f"{clean_dir}/{ORDERS_OUTPUT}", CLEAN_ORDERS), run_ts, span)


def _fresh(spark: SparkSession, data_dir: str):
    return preprocess(read_table(spark, data_dir, "order_lines"))


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_orders(_fresh(spark, data_dir).orders)


def conform_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_lanes(_fresh(spark, data_dir).lanes)


def upsert_lane_scores(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return merge_lanes(read_table(spark, data_dir, "lane_scores"), _fresh(spark, data_dir).lanes, run_ts)


def upsert_order_store(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return merge_orders(read_table(spark, data_dir, "order_store"), _fresh(spark, data_dir).orders, run_ts)


def upsert_lanes_stable_ids(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    fresh = conform.conform_lanes(_fresh(spark, data_dir).lanes)
    return up.upsert_lanes_by_label(read_table(spark, data_dir, "lane_scores"), fresh, run_ts)


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    source = conform.conform_orders(_fresh(spark, data_dir).orders)
    return up.merge_outcomes(read_table(spark, data_dir, "order_store"), source, ["order_id"], ORDER_UPDATE_COLUMNS)


RECONCILED_COLUMNS = ["ship_days_real", "ship_days_sched", "quantity", "order_status", "order_date", "ship_date"]


def reconcile(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Stored orders whose never-updated columns now differ from the export."""
    s = stored.select("order_id", *[F.col(c).alias(f"s_{c}") for c in RECONCILED_COLUMNS + ["delay_days"]])
    e = exported.select("order_id", *[F.col(c).alias(f"e_{c}") for c in RECONCILED_COLUMNS + ["delay_days"]])
    j = s.join(e, "order_id", "inner")
    flags = [F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"e_{c}")), F.lit(c)) for c in RECONCILED_COLUMNS]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (j.withColumn("changed", changed).where(F.size("changed") > 0)
            .select("order_id", "changed", F.col("s_delay_days").alias("stored_delay"),
                    F.col("e_delay_days").alias("export_delay")))


def reconcile_store_with_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(read_table(spark, data_dir, "order_store"),
                     conform.conform_orders(_fresh(spark, data_dir).orders))


def order_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery state of the stored and newly exported orders, with its period."""
    clean = clean_order_lines(read_table(spark, data_dir, "order_lines"), medians={}).lines
    return delivery_history(read_table(spark, data_dir, "order_store"), clean)


def lane_id_shift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_ops.lane_id_shifts(_fresh(spark, data_dir).lanes, read_table(spark, data_dir, "lane_scores"))


def lane_drift_since_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_ops.lane_drift(_fresh(spark, data_dir).lanes, read_table(spark, data_dir, "lane_scores"))


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in STORED_TABLES}


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _stored(spark, data_dir)
    return constraints.store_violations(t["lane_scores"], t["order_store"], t["detections"])


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.table_row_counts(_stored(spark, data_dir))


def ensure_store_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create absent stored tables over a warehouse holding the folder's tables; describe them."""
    wh = warehouse_over(spark, data_dir, "ensure_tables")
    created = ensure_tables(wh)
    log.info("ensure_store_tables: created %s", created)
    return describe_tables(wh)


def load_order_store(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Preprocess the folder's order lines, load them into its stored tables, return the published orders."""
    wh = warehouse_over(spark, data_dir, "load")
    clean_dir = run_dir(spark, "load_clean")
    run_preprocess(read_table(spark, data_dir, "order_lines"), clean_dir)
    load_cleaned(wh, clean_dir, run_ts)
    return wh.read("order_store")


def publish_partitioned(wh: Warehouse, name: str, df: DataFrame, partition_by: list[str]) -> int:
    """Write a table partitioned on disk and switch readers to it in one step."""
    return wh.publish({name: wh.stage(name, df, partition_by=partition_by)})


def publish_orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_over(spark, data_dir, "orders_by_year", tables=("order_store",))
    publish_partitioned(wh, "order_store_by_year", wh.read("order_store"), ["order_year"])
    return wh.read("order_store_by_year").select(
        "order_id", "supplier_id", "order_year", "order_month", "delay_days", "delivery_status", "created_at")
