"""Streaming versions of the lane scores, status merge, late-export audit,
monthly late rate and scoring of new orders.

Each job reads order lines with ``readStream`` and keeps its progress in a
checkpoint folder, so a stopped job resumes without counting a line twice.
Lines are cleaned one at a time (no medians, which need the whole table).
Sinks are idempotent per micro-batch: a replayed batch publishes the same
table version again or is skipped by the file sink's log.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lanewatch.functions.casting import cut_text, lenient_integer
from lanewatch.functions.dates import parse_timestamp
from lanewatch.functions.nulls import null_tokens, present_number
from lanewatch.operators import anomaly as A, cleaning
from lanewatch.schemas import LANE, ORDER_LINES, ORDER_STORE, STORED_TABLES
from lanewatch.session import run_dir
from lanewatch.sources.tables import read_table, table_path
from lanewatch.sources.warehouse import BUCKET_SPAN, MAX_PARTS, Warehouse, touched_buckets

log = logging.getLogger(__name__)

LATE_EXPORT = dt.timedelta(days=30)
MONTH_GRACE_DAYS = 30


def order_line_stream(spark: SparkSession, folder: str, table: str = "order_lines",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files: the part files of the folder ``<table>.parquet``
    if there is one, else files named ``<table>*.parquet``."""
    reader = spark.readStream.schema(ORDER_LINES)
    parts = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, table))
    fs = parts.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(parts) and fs.getFileStatus(parts).isDirectory():
        folder = table_path(folder, table)
    else:
        reader = reader.option("pathGlobFilter", f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def clean_each_line(lines: DataFrame) -> DataFrame:
    """Per-line cleaning: drop incomplete lines, fill labels, parse dates, derive delay."""
    kept = cleaning.fill_unknown_labels(cleaning.drop_incomplete_lines(lines))
    return cleaning.derive_delay(cleaning.parse_order_dates(kept))


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# -- lane delay scores -------------------------------------------------------

def lane_delay_totals(clean: DataFrame) -> DataFrame:
    """Running sums per lane; the means are taken when the totals are read."""
    return clean.groupBy(*LANE).agg(F.count(F.lit(1)).alias("lines"),
                                    F.sum("delay_days").alias("delay_sum"),
                                    F.sum("is_delayed").alias("late_lines"))


def lane_scores_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(*LANE, F.col("lines").cast("bigint"),
                         (F.col("delay_sum") / F.col("lines")).alias("avg_delay_days"),
                         (F.col("late_lines") * 100.0 / F.col("lines")).alias("late_rate"))


def run_lane_delay_scores(lines: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Keep per-lane totals current; each micro-batch publishes the whole (small) lane table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.publish({"lane_delay_totals": wh.stage("lane_delay_totals", batch)})

    _run(lane_delay_totals(clean_each_line(lines)).writeStream.outputMode("complete").foreachBatch(publish),
         checkpoint)
    return lane_scores_from_totals(wh.read("lane_delay_totals"))


def stream_lane_delay_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or run_dir(spark, "stream_lane_scores")
    return run_lane_delay_scores(order_line_stream(spark, data_dir), Warehouse(spark, f"{work_dir}/warehouse"),
                                 f"{work_dir}/checkpoint")


# -- late export audit -------------------------------------------------------

def late_exports(lines: DataFrame, threshold: dt.timedelta = LATE_EXPORT) -> DataFrame:
    ship_ts = parse_timestamp(F.col("ship_date"))
    gap = F.unix_micros("extracted_at") - F.unix_micros(ship_ts)
    limit = int(threshold.total_seconds() * 1_000_000)
    return (lines.select("line_id", "order_id", "extracted_at", gap.alias("_gap"))
            .where(F.col("_gap").isNotNull() & (F.col("_gap") > F.lit(limit)))
            .select("line_id", "order_id", "extracted_at",
                    F.floor(F.col("_gap") / F.lit(86_400_000_000)).cast("bigint").alias("days_late")))


def stream_late_export_audit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append late-exported lines to a Parquet sink (exactly once through the sink's log)."""
    work_dir = work_dir or run_dir(spark, "stream_late_exports")
    out = f"{work_dir}/late_exports"
    _run(late_exports(order_line_stream(spark, data_dir)).writeStream.format("parquet").option("path", out)
         .outputMode("append"), f"{work_dir}/checkpoint")
    return spark.read.parquet(out)


# -- monthly late rate with closing months -------------------------------------

def month_close(grace_days: int = MONTH_GRACE_DAYS) -> Column:
    """When the month of ``order_year`` and ``order_month`` closes."""
    months = F.col("order_year") * 12 + F.col("order_month")
    zero, utc = F.lit(0), F.lit("UTC")
    following = F.make_timestamp(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1), zero, zero, zero, utc)
    # In microseconds, as intervals of days follow the clock changes of the session's zone.
    return F.timestamp_micros(F.unix_micros(following) + F.lit(grace_days * 86_400_000_000))


def month_totals(clean: DataFrame, grace_days: int = MONTH_GRACE_DAYS) -> DataFrame:
    """Lines and late lines per order month, of lines exported before the month closes."""
    return (clean.where(F.col("extracted_at") < month_close(grace_days)).groupBy("order_year", "order_month")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("is_delayed").cast("bigint").alias("late_lines")))


def run_monthly_late_rate(lines: DataFrame, wh: Warehouse, checkpoint: str, grace_days: int = MONTH_GRACE_DAYS) -> DataFrame:
    """Publish each month's late rate once the export clock passes its close, and all months at the end.

    Each micro-batch adds its sums to the totals and stores its id with them, so a
    replayed batch is not added twice. Lines of a closed month that arrive later but
    were exported in time correct it.
    """
    def rates(totals: DataFrame) -> DataFrame:
        return totals.select("order_year", "order_month", "lines", "late_lines",
                             (F.col("late_lines") * 100.0 / F.col("lines")).alias("late_rate"))

    def add(batch: DataFrame, batch_id: int) -> None:
        clean = clean_each_line(batch)
        clock = batch.agg(F.max("extracted_at")).first()[0]
        totals = month_totals(clean, grace_days)
        if wh.exists("month_totals"):
            old = wh.read("month_totals")
            last, earlier = old.agg(F.max("batch_id"), F.max("clock")).first()
            if last is not None and last >= batch_id:
                return
            clock = max((c for c in (clock, earlier) if c), default=None)
            totals = totals.unionByName(old.drop("batch_id", "clock")).groupBy("order_year", "order_month").agg(
                F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
        staged = wh.stage("month_totals", totals.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "clock": F.lit(clock).cast("timestamp")}))
        closed = wh.spark.read.parquet(staged["path"]).where(month_close(grace_days) <= F.col("clock"))
        wh.publish({"month_totals": staged, "monthly_late_rate": wh.stage("monthly_late_rate", rates(closed))})

    _run(lines.writeStream.foreachBatch(add), checkpoint)
    if wh.exists("month_totals"):
        wh.publish({"monthly_late_rate": wh.stage("monthly_late_rate", rates(wh.read("month_totals")))})
    return wh.read("monthly_late_rate")


def stream_monthly_late_rate(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or run_dir(spark, "stream_monthly_late_rate")
    return run_monthly_late_rate(order_line_stream(spark, data_dir), Warehouse(spark, f"{work_dir}/warehouse"),
                                 f"{work_dir}/checkpoint")


# -- delivery status merge -------------------------------------------------------

NEWS_COLUMNS = ["order_id", "extracted_at", "file_row", "delay_days", "is_delayed", "late_delivery_risk",
                "delivery_status"]


def delivery_news(lines: DataFrame) -> DataFrame:
    """Usable lines as delivery news rows (order id and both day counts present)."""
    usable = lines.where(F.col("order_id").isNotNull() & present_number(F.col("ship_days_real"))
                         & present_number(F.col("ship_days_sched")))
    delay = F.col("ship_days_real") - F.col("ship_days_sched")
    return usable.select(
        "order_id", "extracted_at", "file_row",
        delay.cast("decimal(10,2)").alias("delay_days"),
        (delay > 0).cast("int").alias("is_delayed"),
        lenient_integer(F.col("late_delivery_risk"), lines.schema["late_delivery_risk"].dataType, "int")
        .alias("late_delivery_risk"),
        cut_text(null_tokens(F.col("delivery_status")), 50).alias("delivery_status"))


def latest_news(news: DataFrame) -> DataFrame:
    """Per order the news row exported last, ties by the smallest export position."""
    w = Window.partitionBy("order_id").orderBy(F.col("extracted_at").desc(), F.col("file_row").asc())
    return news.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def apply_news(store: DataFrame, news: DataFrame) -> DataFrame:
    """Stored orders with the four delivery columns taken from their latest news."""
    s = store.select("order_id", "delay_days", "is_delayed", "late_delivery_risk", "delivery_status",
                     F.lit(True).alias("_s"))
    n = news.select("order_id", *[F.col(c).alias(f"n_{c}") for c in NEWS_COLUMNS[3:]], F.lit(True).alias("_n"))
    j = s.join(n, "order_id", "full_outer")
    has = F.col("_n").isNotNull()
    return j.select("order_id", *[F.when(has, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) for c in NEWS_COLUMNS[3:]])


def with_news(stored: DataFrame, news: DataFrame) -> DataFrame:
    """Stored orders in full, with the four delivery columns of those that have news."""
    fresh = news.select("order_id", F.struct(*NEWS_COLUMNS[3:]).alias("_news"))
    return stored.join(fresh, "order_id", "left").select(*[
        F.when(F.col("_news").isNotNull(), F.col(f"_news.{c}")).otherwise(F.col(c)).alias(c)
        if c in NEWS_COLUMNS[3:] else F.col(c) for c in stored.columns])


def run_order_status_upsert(lines: DataFrame, wh: Warehouse, checkpoint: str, span: int = BUCKET_SPAN) -> DataFrame:
    """Merge delivery news into the stored orders, the latest export winning.

    The stored orders and the latest news of each order are split into the same
    ranges of order ids. Each micro-batch merges its news into the ranges that it
    falls into and publishes both tables at once; the others keep their files. Only
    the latest news of an order counts, so a replayed batch or a restart changes
    nothing. Returns every order that is stored or has news.
    """
    wh.split("order_store", "order_id", span)
    span = wh.tables()["order_store"]["span"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not wh.exists("status_news"):
            wh.publish({"status_news": wh.stage_buckets(delivery_news(batch).limit(0), "status_news", "order_id", span)})
        fresh = wh.read_staged(wh.stage("status_batches", latest_news(delivery_news(batch))))
        buckets = touched_buckets(fresh, "order_id", span)
        if not buckets:
            return
        merged = wh.stage_buckets(latest_news(wh.read("status_news", buckets).unionByName(fresh)), "status_news", "order_id", span)
        orders = wh.stage_buckets(with_news(wh.read("order_store", buckets), wh.read_staged(merged)), "order_store", "order_id", span)
        checked = {"checked": wh.tables()["order_store"].get("checked", False)}
        wh.publish({"status_news": wh.replaced("status_news", merged, buckets),
                    "order_store": wh.replaced("order_store", orders, buckets) | checked})

    _run(lines.writeStream.foreachBatch(merge), checkpoint)
    if not wh.exists("status_news"):
        return wh.read("order_store").select("order_id", *NEWS_COLUMNS[3:])
    return apply_news(wh.read("order_store"), wh.read("status_news"))


def stream_order_status_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the streamed lines into a warehouse in ``work_dir`` that starts with the folder's stored orders."""
    work_dir = work_dir or run_dir(spark, "stream_status_upsert")
    wh = kept_warehouse(spark, data_dir, work_dir, ("order_store",))
    return run_order_status_upsert(order_line_stream(spark, data_dir), wh, f"{work_dir}/checkpoint")


def kept_warehouse(spark: SparkSession, data_dir: str, work_dir: str, tables: tuple[str, ...]) -> Warehouse:
    """The warehouse beside a stream's checkpoint; on the first run it adopts the folder's tables."""
    wh = Warehouse(spark, f"{work_dir}/warehouse")
    if not wh.version():
        wh.publish({name: wh.adopt(name, table_path(data_dir, name)) for name in tables})
    return wh


# -- scoring new orders --------------------------------------------------------------

def compact(wh: Warehouse, max_parts: int = MAX_PARTS) -> None:
    """Write tables and buckets anew that batches have left in more than ``max_parts`` parts."""
    if crowded := wh.crowded_buckets("order_store", max_parts):
        span = wh.tables()["order_store"]["span"]
        whole = wh.stage_buckets(wh.read("order_store", crowded), "order_store", "order_id", span)
        wh.publish({"order_store": wh.replaced("order_store", whole, crowded)})
    parts = wh.tables()["detections"].get("path")
    if isinstance(parts, list) and len(parts) > max_parts:
        wh.publish({"detections": wh.stage("detections", wh.read("detections"))})


def run_score_new_orders(lines: DataFrame, wh: Warehouse, forest, stats, offset, checkpoint: str,
                         run_ts: dt.datetime) -> DataFrame:
    """Score each micro-batch's new orders with a kept forest; append flagged ones to detections.

    New orders are stored in the same publication, so each is scored once, however
    often its lines or a batch come again, and no detection lacks its order.
    """
    from lanewatch.operators.conform import conform_lanes, conform_orders
    from lanewatch.operators.lanes import attach_lane_id, lane_scorecard
    from lanewatch.operators.orders import first_line_per_order, project_orders
    from lanewatch.operators.upsert import upsert_lanes_by_label
    from lanewatch.plans.detect import detection_rows, score_against_model

    wh.split("order_store", "order_id")
    span = wh.tables()["order_store"]["span"]

    def score(batch: DataFrame, batch_id: int) -> None:
        known = wh.read("order_store", touched_buckets(batch, "order_id", span)).select("order_id")
        # Written once, as the lanes and the orders both come from these lines.
        clean = wh.read_staged(wh.stage("new_lines", clean_each_line(batch).join(known, "order_id", "left_anti")))
        stored = wh.read("lane_scores")
        unknown = lane_scorecard(clean).join(stored.select(*LANE), LANE, "left_anti")
        lanes = wh.stage("lane_scores", upsert_lanes_by_label(stored, conform_lanes(unknown), run_ts))
        ids = wh.spark.read.parquet(lanes["path"]).select("supplier_id", *LANE)
        orders = conform_orders(project_orders(attach_lane_id(first_line_per_order(clean), ids)))
        orders = orders.withColumn("created_at", F.lit(run_ts).cast("timestamp")).select(*[f.name for f in ORDER_STORE])
        part = wh.stage_buckets(orders, "order_store", "order_id", span)
        flagged = score_against_model(wh.read_staged(part), forest, stats, offset)
        start = wh.read("detections").agg(F.coalesce(F.max("result_id"), F.lit(0))).first()[0]
        wh.publish({"lane_scores": lanes, "order_store": wh.extended("order_store", part),
                    "detections": wh.stage_append("detections", detection_rows(flagged, start, run_ts))})
        compact(wh)

    _run(lines.writeStream.foreachBatch(score), checkpoint)
    return wh.read("detections")


def stream_score_new_orders(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            seed: int = 42) -> DataFrame:
    """Score streamed orders that are not stored yet by the forest kept in ``work_dir``; returns the new detections."""
    from lanewatch.plans.common import DEFAULT_RUN_TS
    from lanewatch.plans.detect import kept_model
    work_dir = work_dir or run_dir(spark, "stream_score")
    wh = kept_warehouse(spark, data_dir, work_dir, tuple(STORED_TABLES))
    before = read_table(spark, data_dir, "detections").agg(F.coalesce(F.max("result_id"), F.lit(0))).first()[0]
    forest, stats, offset = kept_model(spark, f"{work_dir}/model", read_table(spark, data_dir, "order_store"), seed)
    out = run_score_new_orders(order_line_stream(spark, data_dir), wh, forest, stats, offset,
                               f"{work_dir}/checkpoint", DEFAULT_RUN_TS)
    return out.where(F.col("result_id") > F.lit(before))
