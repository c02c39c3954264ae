"""Scoring: Isolation Forest over the stored orders, thresholds, tiers and detections.

Plan shape: one aggregation for the scaler, one hash-ordered sample for the
trees, trees grown per group on executors, then a vectorised scoring pass over
every order with the broadcast forest. The scores are checkpointed, because
the exact threshold and the flagged rows read them more than once.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from lanewatch.operators import anomaly as A, constraints
from lanewatch.operators.forest import Forest, NODE_SCHEMA, fit_forest, forest_nodes, score_forest
from lanewatch.plans.common import DEFAULT_RUN_TS, warehouse_over
from lanewatch.schemas import ANOMALY_FEATURES, DETECTIONS, RISK_TIERS
from lanewatch.session import run_dir
from lanewatch.sources.csv import path_exists
from lanewatch.sources.tables import read_table
from lanewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class Detection:
    forest: Forest | None
    stats: dict
    offset: float | None
    scored: DataFrame   # order_id, unscaled features (nulls 0), raw_score, score, is_anomaly, risk_level
    n: int


def fit_scaled(orders: DataFrame, seed: int = 42, n_trees: int = 200, max_samples: int = 256):
    features = A.fill_features(A.scan_features(orders))
    stats = A.feature_stats(features)
    scaled = A.standardize(features.select("order_id", *ANOMALY_FEATURES), stats)
    n = features.count()
    forest = fit_forest(scaled, "order_id", ANOMALY_FEATURES, n_trees, max_samples, seed, n=n)
    return features, stats, scaled, forest, n


def score_with(features: DataFrame, stats: dict, forest: Forest | None) -> DataFrame:
    """Raw scores of every row, with its unscaled features alongside."""
    raw = features.select("order_id", *[F.col(c).alias(f"x_{c}") for c in ANOMALY_FEATURES], *ANOMALY_FEATURES)
    scaled = A.standardize(raw, stats)
    scored = score_forest(scaled, forest, ["order_id"] + [f"x_{c}" for c in ANOMALY_FEATURES])
    return scored.select("order_id", *[F.col(f"x_{c}").alias(c) for c in ANOMALY_FEATURES], "mean_path", "raw_score")


def detect(orders: DataFrame, seed: int = 42, n_trees: int = 200, max_samples: int = 256,
           contamination: float = A.CONTAMINATION) -> Detection:
    features, stats, _, forest, n = fit_scaled(orders, seed, n_trees, max_samples)
    scored = score_with(features, stats, forest).checkpoint(eager=True)
    offset = A.contamination_offset(scored, "raw_score", contamination) if n else None
    flagged = A.classify_risk(A.flag_by_offset(scored, "raw_score", offset))
    return Detection(forest, stats, offset, flagged, n)


def detection_rows(flagged: DataFrame, start_after: int, run_ts: dt.datetime) -> DataFrame:
    """The stored detection rows of the flagged orders, with new result ids."""
    rows = flagged.where("is_anomaly = 1")
    with_ids = A.assign_result_ids(rows, start_after, run_ts)
    return with_ids.select(
        "result_id", "order_id",
        F.col("score").cast("decimal(10,6)").alias("anomaly_score"),
        F.lit(1).cast("int").alias("is_anomaly"), "risk_level",
        F.col("delay_days").cast("decimal(10,2)").alias("delay_days"),
        F.col("quantity").cast("double").alias("quantity"),
        F.col("discount_rate").cast("decimal(8,4)").alias("discount_rate"),
        F.col("profit_ratio").cast("decimal(8,4)").alias("profit_ratio"),
        "detected_at")


def replace_detections(wh: Warehouse, new_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Replace every stored detection with ``new_rows`` in one publication.

    New result ids start above the largest stored id; every order id must be a
    stored order, checked before publishing. Returns the published table.
    """
    base = wh.version()
    start = 0
    if wh.exists("detections"):
        start = wh.read("detections").agg(F.coalesce(F.max("result_id"), F.lit(0))).first()[0]
    cols = [c for c in new_rows.columns if c not in ("result_id", "detected_at", "is_anomaly")]
    rows = A.assign_result_ids(new_rows.select(*cols), start, run_ts).withColumn("is_anomaly", F.lit(1))
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in DETECTIONS])
    staged = wh.stage("detections", rows)
    written = wh.spark.read.parquet(staged["path"])
    constraints.assert_no_violations(constraints.store_violations(None, wh.read("order_store"), written))
    wh.publish({"detections": staged}, expected_version=base)
    return wh.read("detections")


def run_detection(wh: Warehouse, run_ts: dt.datetime = DEFAULT_RUN_TS, seed: int = 42) -> dict:
    """The scoring job: refit, flag, tier, report and replace the stored detections."""
    d = detect(wh.read("order_store"), seed=seed)
    flagged_n = d.scored.agg(F.sum("is_anomaly")).first()[0] or 0
    tiers = {r.risk_level: r.orders for r in A.tier_counts(d.scored).collect()}
    log.info("detect: %d of %d orders flagged (%.1f%%); tiers %s", flagged_n, d.n,
             100.0 * flagged_n / d.n if d.n else 0.0, tiers)
    replace_detections(wh, detection_rows(d.scored, 0, run_ts).drop("result_id", "detected_at"), run_ts)
    return {"orders": d.n, "flagged": flagged_n, "tiers": tiers, "offset": d.offset}


# -- models kept between runs --------------------------------------------

def save_model(spark: SparkSession, path: str, forest: Forest, stats: dict, offset: float | None) -> None:
    forest_nodes(spark, forest).write.mode("errorifexists").parquet(f"{path}/nodes")
    params = {"features": forest.features, "n_trees": forest.n_trees, "sample_size": forest.sample_size,
              "max_depth": forest.max_depth, "seed": forest.seed, "stats": stats, "offset": offset}
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("errorifexists").text(
        f"{path}/params")


def load_model(spark: SparkSession, path: str) -> tuple[Forest, dict, float | None]:
    p = json.loads(spark.read.text(f"{path}/params").first()[0])
    nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes").toPandas()
    forest = Forest(p["features"], p["n_trees"], p["sample_size"], p["max_depth"], p["seed"], nodes)
    return forest, {k: tuple(v) for k, v in p["stats"].items()}, p["offset"]


def kept_model(spark: SparkSession, path: str, orders: DataFrame, seed: int = 42) -> tuple[Forest, dict, float | None]:
    """The model at ``path``; fitted on ``orders`` and saved there if there is none yet."""
    if not path_exists(spark, f"{path}/params/_SUCCESS"):
        d = detect(orders, seed=seed)
        save_model(spark, path, d.forest, d.stats, d.offset)
    return load_model(spark, path)


def score_against_model(orders: DataFrame, forest: Forest, stats: dict, offset: float) -> DataFrame:
    """Flag and tier new orders with a kept forest, scaler and threshold (no refit)."""
    features = A.fill_features(A.scan_features(orders))
    return A.classify_risk(A.flag_by_offset(score_with(features, stats, forest), "raw_score", offset))


# -- jobs over a data folder ---------------------------------------------

def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_store")


def scan_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scan_features(_store(spark, data_dir))


def prepare_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fill_features(A.scan_features(_store(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = A.fill_features(A.scan_features(_store(spark, data_dir)))
    return A.standardize(features, A.feature_stats(features))


def isolation_forest_fit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The node table of a forest of 200 trees grown on the stored orders."""
    _, _, _, forest, _ = fit_scaled(_store(spark, data_dir), seed)
    if forest is None:
        return spark.createDataFrame([], NODE_SCHEMA)
    return forest_nodes(spark, forest)


def isolation_forest_score(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean path length and raw score of every stored order."""
    features, stats, _, forest, _ = fit_scaled(_store(spark, data_dir), seed)
    return score_with(features, stats, forest).select("order_id", "mean_path", "raw_score")


def detect_order_anomalies(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                           seed: int = 42) -> DataFrame:
    """The whole scoring job over a warehouse holding the folder's tables; returns the new detections."""
    wh = warehouse_over(spark, data_dir, "detect")
    run_detection(wh, run_ts, seed)
    return wh.read("detections")


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _store(spark, data_dir).select("order_id")
    flagged = (_detections(spark, data_dir).where("is_anomaly = 1").select("order_id").distinct()
               .join(orders, "order_id", "left_semi"))
    f = flagged.agg(F.count(F.lit(1)).alias("flagged"))
    o = orders.agg(F.count(F.lit(1)).alias("orders"))
    return f.crossJoin(o).select(
        "flagged", "orders",
        F.when(F.col("orders") > 0, F.col("flagged") * 100.0 / F.col("orders")).alias("flagged_pct"))


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.tier_counts(A.tier_of_orders(_store(spark, data_dir).select("order_id"), _detections(spark, data_dir)))


def normalize_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.normalize_scores(_detections(spark, data_dir)).select("result_id", "order_id", "anomaly_score",
                                                                   "normalized")


def classify_risk_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.percentile_tiers(_detections(spark, data_dir)).select("result_id", "order_id", "risk_level")


def score_orders_with_saved_forest(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                                   seed: int = 42) -> DataFrame:
    """Fit on the stored orders once and keep the model; score the export's orders against it."""
    from lanewatch.operators.conform import conform_orders
    from lanewatch.plans.preprocess import preprocess
    model_dir = model_dir or run_dir(spark, "forest_model")
    forest, stats, offset = kept_model(spark, model_dir, _store(spark, data_dir), seed)
    batch = conform_orders(preprocess(read_table(spark, data_dir, "order_lines")).orders)
    return score_against_model(batch, forest, stats, offset).select(
        "order_id", "raw_score", "score", "is_anomaly", "risk_level")


def detection_run_stability(spark: SparkSession, data_dir: str, seeds=(42, 7, 2024)) -> DataFrame:
    """Pairwise agreement (Jaccard) of the flagged order sets of forests with different seeds."""
    orders = _store(spark, data_dir)
    flagged = [detect(orders, seed=s).scored.where("is_anomaly = 1").select("order_id", F.lit(s).alias("seed")) for s in seeds]
    flags = reduce(DataFrame.union, flagged).groupBy("order_id").agg(
        *[F.max((F.col("seed") == s).cast("int")).alias(f"f{s}") for s in seeds])
    aggs = []
    for s in seeds:
        aggs.append(F.sum(f"f{s}").alias(f"n{s}"))
    pairs = [(a, b) for i, a in enumerate(seeds) for b in seeds[i + 1:]]
    for a, b in pairs:
        aggs.append(F.sum(F.col(f"f{a}") * F.col(f"f{b}")).alias(f"both_{a}_{b}"))
    row = flags.agg(*aggs).first()
    out = []
    for a, b in pairs:
        na, nb, both = row[f"n{a}"] or 0, row[f"n{b}"] or 0, row[f"both_{a}_{b}"] or 0
        union = na + nb - both
        out.append((a, b, na, nb, both, both / union if union else 1.0))
    return spark.createDataFrame(out, "seed_a int, seed_b int, flagged_a bigint, flagged_b bigint, "
                                      "flagged_both bigint, jaccard double")
