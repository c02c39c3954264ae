"""Merge of a source table into a stored table on a key, as one set-based join.

A matched row takes only the listed update columns from the source (a source
null overwrites), keeps everything else as stored, and keeps its creation
time; a source-only row is inserted whole and stamped; a target-only row stays.
Nothing is deleted, and merging the same source twice equals merging it once.
Both sides are shuffled once on the key; a stored table bucketed on the key
would spare its side that shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from lanewatch.schemas import LANE, LANE_UPDATE_COLUMNS


def _dedupe_source(source: DataFrame, keys: list[str], update_cols: list[str], order_col: str) -> DataFrame:
    """One row per key: inserted values from the first occurrence, updates from the last."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasts = {c: F.last(F.col(c), ignorenulls=False).over(whole) for c in update_cols}
    return (source.withColumns(lasts).withColumn("_pos", F.row_number().over(w))
            .where("_pos = 1").drop("_pos", order_col))


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str],
           run_ts: dt.datetime | Column, created_col: str = "created_at", order_col: str | None = None,
           schema: T.StructType | None = None) -> DataFrame:
    """The target after merging the source on ``keys``.

    ``order_col`` names the source order when keys may repeat; without it the
    source keys are taken to be unique. ``run_ts`` may be a column of the source, named with ``s.``.
    """
    schema = schema or target.schema
    if order_col:
        source = _dedupe_source(source, keys, update_cols, order_col)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    j = t.join(s, on=keys, how="full_outer")
    in_t = F.col("t._in_target").isNotNull()
    in_s = F.col("s._in_source").isNotNull()
    cols = []
    for f in schema:
        n = f.name
        if n in keys:
            c = F.col(n)
        elif n == created_col:
            c = F.when(in_t, F.col(f"t.{n}")).otherwise(F.lit(run_ts))
        elif n in update_cols:
            c = F.when(in_s, F.col(f"s.{n}")).otherwise(F.col(f"t.{n}"))
        else:
            c = F.when(in_t, F.col(f"t.{n}")).otherwise(F.col(f"s.{n}"))
        cols.append(c.cast(f.dataType).alias(n))
    return j.select(*cols)


def merge_outcomes(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Per merge outcome (inserted, updated, unchanged, kept) the number of distinct keys."""
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in update_cols]).withColumn("_t", F.lit(True))
    s = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in update_cols]).withColumn("_s", F.lit(True))
    j = t.join(s, keys, "full_outer")
    same = F.lit(True)
    for c in update_cols:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    outcome = (F.when(F.col("_t").isNull(), "inserted").when(F.col("_s").isNull(), "kept")
               .when(same, "unchanged").otherwise("updated"))
    counts = j.groupBy(outcome.alias("outcome")).agg(F.count_distinct(*keys).alias("orders"))
    spark = target.sparkSession
    names = spark.createDataFrame([(o,) for o in ["inserted", "updated", "unchanged", "kept"]], "outcome string")
    return (names.join(F.broadcast(counts), "outcome", "left")
            .select("outcome", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def _first_and_last_lanes(source: DataFrame, update_cols: list[str], order_col: str) -> DataFrame:
    """The rows that each lane comes first with, updated by those that it comes last with."""
    w = Window.partitionBy(*LANE).orderBy(order_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    again = F.last(order_col).over(whole) != F.col(order_col)
    lasts = {c: F.when(again, F.last(c).over(whole)).otherwise(F.col(c)) for c in update_cols}
    return source.withColumns({**lasts, "_turn": F.rank().over(w)}).where("_turn = 1").drop("_turn")


def upsert_lanes_by_label(target: DataFrame, source: DataFrame, run_ts: dt.datetime | Column,
                          update_cols: list[str] = LANE_UPDATE_COLUMNS, order_col: str | None = None) -> DataFrame:
    """Merge lanes matched on the labels themselves, so a known lane keeps its id.

    New lanes take ids after the largest stored id in ascending label order.
    The lane tables are small, so the numbering window runs on new lanes only.
    A source of several scorecards names their order in ``order_col``; the result
    is that of merging one after the other. ``run_ts`` may be a column of the source, named with ``s.``.
    """
    schema = target.schema
    if order_col:
        source = _first_and_last_lanes(source, update_cols, order_col)
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.drop("supplier_id").withColumn("_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in LANE]
    j = t.join(s, cond, "full_outer")
    in_t = F.col("t._t").isNotNull()
    in_s = F.col("s._s").isNotNull()
    top = target.agg(F.coalesce(F.max("supplier_id"), F.lit(0)).alias("top"))
    turn = [F.col(f"s.{order_col}").alias("_turn")] if order_col else []
    rank = Window.orderBy(*["_turn" for _ in turn], *[F.col(c).asc_nulls_last() for c in LANE])
    labels = [F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in LANE]
    merged = j.select(
        F.col("t.supplier_id").alias("stored_id"), *labels, in_t.alias("_in_t"),
        *[F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in update_cols],
        F.when(in_t, F.col("t.created_at")).otherwise(F.lit(run_ts)).alias("created_at"), *turn,
    )
    known = merged.where("_in_t")
    new = (merged.where("NOT _in_t").crossJoin(F.broadcast(top))
           .withColumn("stored_id", F.col("top") + F.row_number().over(rank)).drop("top"))
    out = known.unionByName(new)
    return out.select(*[(F.col("stored_id") if f.name == "supplier_id" else F.col(f.name)).cast(f.dataType).alias(f.name)
                        for f in schema])
