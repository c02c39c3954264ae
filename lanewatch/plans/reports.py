"""Dashboard panels and audits over the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lanewatch.operators import anomaly as A
from lanewatch.operators.ranking import top_k
from lanewatch.schemas import ANOMALY_FEATURES, LANE, RISK_TIERS
from lanewatch.session import run_dir
from lanewatch.sources.tables import read_table

log = logging.getLogger(__name__)


def lane_late_rate_panel(lanes: DataFrame, k: int | None = None) -> DataFrame:
    ranked = top_k(lanes, [F.col("late_rate").desc(), F.col("supplier_id").asc()], k)
    return ranked.select("rank", "supplier_id", *LANE, "total_orders", "late_rate")


def risk_summary_panel(orders: DataFrame, detections: DataFrame) -> DataFrame:
    tiered = A.tier_of_orders(orders.select("order_id"), detections)
    spark = orders.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(RISK_TIERS)], "risk_level string, _i int")
    per = tiered.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.when(F.col("risk_level") != "NORMAL", F.col("anomaly_score").cast("double"))).alias("avg_score"))
    total = tiered.agg(F.count(F.lit(1)).alias("_total"))
    return (tiers.join(F.broadcast(per), "risk_level", "left").crossJoin(F.broadcast(total)).orderBy("_i")
            .select("risk_level", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.when(F.col("_total") > 0, F.coalesce("orders", F.lit(0)) * 100.0 / F.col("_total"))
                    .alias("share_pct"),
                    "avg_score"))


def anomaly_detail_panel(detections: DataFrame, orders: DataFrame, k: int | None = None) -> DataFrame:
    o = orders.select("order_id", "product_name", "category_name", *LANE, "supplier_id")
    d = detections.select("result_id", "order_id", "anomaly_score", "risk_level")
    joined = d.join(o, "order_id", "inner")
    ranked = top_k(joined, [F.col("anomaly_score").asc(), F.col("order_id").asc(), F.col("result_id").asc()], k)
    return ranked.select("rank", "result_id", "order_id", "anomaly_score", "risk_level", "product_name",
                         "category_name", *LANE, "supplier_id")


def lane_risk_panel(lanes: DataFrame, orders: DataFrame, detections: DataFrame) -> DataFrame:
    """Per stored lane: orders, flagged orders, flagged share and worst score.

    Detections are reduced to one row per order before the join, and the
    per-lane aggregation is partial, so a lane holding a third of all orders
    costs no more than the others.
    """
    worst = detections.groupBy("order_id").agg(F.min("anomaly_score").alias("worst"))
    per_lane = (orders.select("order_id", "supplier_id").join(worst, "order_id", "left")
                .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("orders"),
                                            F.count("worst").alias("flagged"),
                                            F.min("worst").alias("worst_score")))
    return (lanes.select("supplier_id", *LANE).join(per_lane, "supplier_id", "left")
            .select("supplier_id", *LANE,
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("flagged", F.lit(0)).cast("bigint").alias("flagged"),
                    F.when(F.col("orders") > 0, F.col("flagged") * 100.0 / F.col("orders")).alias("flagged_pct"),
                    F.col("worst_score").cast("decimal(10,6)").alias("worst_score")))


def feature_profile(orders: DataFrame, detections: DataFrame) -> DataFrame:
    tiered = A.tier_of_orders(orders.select("order_id", *ANOMALY_FEATURES), detections)
    return tiered.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"avg_{c}") for c in ANOMALY_FEATURES])


def stale_detections(detections: DataFrame, orders: DataFrame) -> DataFrame:
    """Detections whose feature copies differ from the stored order, or whose order is gone."""
    o = orders.select("order_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"o_{c}")
                                    for c in ANOMALY_FEATURES], F.lit(True).alias("_o"))
    d = detections.select("result_id", "order_id", *[F.col(c).cast("double").alias(f"d_{c}")
                                                     for c in ANOMALY_FEATURES])
    j = d.join(o, "order_id", "left")
    missing = F.col("_o").isNull()
    flags = [F.when(~F.col(f"d_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in ANOMALY_FEATURES]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (j.select("result_id", "order_id", missing.alias("missing_order"),
                     F.when(missing, F.lit(None)).otherwise(changed).alias("changed"))
            .where(F.col("missing_order") | (F.size("changed") > 0)))


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def report_lane_late_rate(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return lane_late_rate_panel(_t(spark, data_dir, "lane_scores"), k)


def report_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_summary_panel(_t(spark, data_dir, "order_store"), _t(spark, data_dir, "detections"))


def report_anomaly_detail(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return anomaly_detail_panel(_t(spark, data_dir, "detections"), _t(spark, data_dir, "order_store"), k)


def report_lane_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_risk_panel(_t(spark, data_dir, "lane_scores"), _t(spark, data_dir, "order_store"),
                           _t(spark, data_dir, "detections"))


def anomaly_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_profile(_t(spark, data_dir, "order_store"), _t(spark, data_dir, "detections"))


def detection_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_detections(_t(spark, data_dir, "detections"), _t(spark, data_dir, "order_store"))


def export_dashboard_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three dashboard panels as Parquet for the dashboard to read; list what was written."""
    out_dir = out_dir or run_dir(spark, "dashboard")
    panels = {
        "lane_late_rate": report_lane_late_rate(spark, data_dir),
        "risk_summary": report_risk_summary(spark, data_dir),
        "anomaly_detail": report_anomaly_detail(spark, data_dir),
    }
    rows = []
    for name, df in panels.items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    log.info("dashboard tables written to %s", out_dir)
    return spark.createDataFrame(rows, "panel string, path string, row_count bigint")
