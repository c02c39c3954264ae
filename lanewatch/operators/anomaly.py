"""Anomaly features, thresholds, risk tiers and result ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from lanewatch.functions.nulls import present_number
from lanewatch.operators.quantiles import exact_quantiles
from lanewatch.schemas import ANOMALY_FEATURES, RISK_TIERS

HIGH_CUTOFF = -0.15
MEDIUM_CUTOFF = -0.08
CONTAMINATION = 0.05


def scan_features(orders: DataFrame, features=ANOMALY_FEATURES) -> DataFrame:
    """Order id and the stored features as doubles, nulls kept."""
    return orders.select("order_id", *[F.col(c).cast("double").alias(c) for c in features])


def fill_features(df: DataFrame, features=ANOMALY_FEATURES) -> DataFrame:
    """Null or NaN features become 0."""
    return df.withColumns({c: F.when(present_number(F.col(c)), F.col(c)).otherwise(F.lit(0.0)) for c in features})


def feature_stats(df: DataFrame, features=ANOMALY_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature, in one aggregation."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in features}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / deviation, dividing by 1 where the deviation is 0."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s if s != 0 else 1.0) for c, (m, s) in stats.items()})


def contamination_offset(scored: DataFrame, score_col: str, contamination: float = CONTAMINATION) -> float | None:
    """The exact linear-interpolated ``contamination`` quantile of the scores."""
    return exact_quantiles(scored, {score_col: [contamination]})[(score_col, contamination)]


def flag_by_offset(scored: DataFrame, raw_col: str, offset: float | None) -> DataFrame:
    """score = raw - offset; flagged when strictly below 0."""
    score = F.col(raw_col) - F.lit(offset if offset is not None else 0.0)
    return scored.withColumns({"score": score, "is_anomaly": (score < 0).cast("int")})


def flag_by_contamination(scored: DataFrame, raw_col: str = "raw_score",
                          contamination: float = CONTAMINATION) -> DataFrame:
    return flag_by_offset(scored, raw_col, contamination_offset(scored, raw_col, contamination))


def risk_level(flag: str = "is_anomaly", score: str = "score",
               high: float = HIGH_CUTOFF, medium: float = MEDIUM_CUTOFF):
    return (F.when(F.col(flag) == 0, F.lit("NORMAL"))
            .when(F.col(score) < high, F.lit("HIGH"))
            .when(F.col(score) < medium, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def classify_risk(df: DataFrame, flag: str = "is_anomaly", score: str = "score") -> DataFrame:
    return df.withColumn("risk_level", risk_level(flag, score))


def percentile_tiers(detections: DataFrame, high: float = 0.05, medium: float = 0.20,
                     score: str = "anomaly_score") -> DataFrame:
    """Tiers from quantiles of the flagged scores: at or below q(high) HIGH, q(medium) MEDIUM."""
    q = exact_quantiles(detections, {score: [high, medium]})
    qh, qm = q[(score, high)], q[(score, medium)]
    s = F.col(score).cast("double")
    return detections.withColumn("risk_level", F.when(s <= F.lit(qh), "HIGH").when(s <= F.lit(qm), "MEDIUM")
                                 .otherwise("LOW"))


def normalize_scores(detections: DataFrame, score: str = "anomaly_score") -> DataFrame:
    """(hi - s) / (hi - lo), so the most unusual row is 1; all 0 when hi = lo."""
    bounds = detections.agg(F.min(score).cast("double").alias("_lo"), F.max(score).cast("double").alias("_hi"))
    s = F.col(score).cast("double")
    span = F.col("_hi") - F.col("_lo")
    return (detections.crossJoin(F.broadcast(bounds))
            .withColumn("normalized", F.when(span == 0, F.lit(0.0)).otherwise((F.col("_hi") - s) / span))
            .drop("_lo", "_hi"))


def assign_result_ids(df: DataFrame, start_after: int, run_ts: dt.datetime, order_cols=("order_id",),
                      buckets: int | None = None) -> DataFrame:
    """Dense ids start_after+1.. and the run time; the same ids however the data is split.

    Rows are hashed into buckets; per-bucket counts (one row per bucket) give
    each bucket an offset, and rows are numbered within their bucket in key
    order. Only the bucket counts are ordered as a whole.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order_cols]
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    counts = b.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*cols)
    return (b.join(F.broadcast(offsets), "_bucket")
            .withColumn("result_id", (F.lit(int(start_after)) + F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .withColumn("detected_at", F.lit(run_ts).cast("timestamp"))
            .drop("_bucket", "_offset"))


def tier_of_orders(orders: DataFrame, detections: DataFrame) -> DataFrame:
    """Each stored order with the tier of its detection (lowest result id), else NORMAL."""
    det = (detections.groupBy("order_id")
           .agg(F.min_by("risk_level", "result_id").alias("risk_level"),
                F.min_by("anomaly_score", "result_id").alias("anomaly_score")))
    return (orders.join(det, "order_id", "left")
            .withColumn("risk_level", F.coalesce("risk_level", F.lit("NORMAL"))))


def tier_counts(tiered: DataFrame) -> DataFrame:
    """Orders per tier, all four tiers listed, 0 for an empty one."""
    spark = tiered.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(RISK_TIERS)], "risk_level string, _i int")
    counts = tiered.groupBy("risk_level").agg(F.count(F.lit(1)).alias("orders"))
    return (tiers.join(F.broadcast(counts), "risk_level", "left").orderBy("_i")
            .select("risk_level", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def approx_contamination_offset(scored: DataFrame, score_col: str, contamination: float = CONTAMINATION,
                                accuracy: int = 10000) -> DataFrame:
    """One row: a sketch-based threshold (rank error 1/accuracy) and the scores strictly below it."""
    offset = scored.agg(F.percentile_approx(score_col, contamination, accuracy).alias("offset"))
    return (scored.crossJoin(F.broadcast(offset))
            .agg(F.first("offset").alias("offset"),
                 F.count_if(F.col(score_col) < F.col("offset")).alias("flagged")))
