"""Preprocessing: raw order lines to clean lines, the lane scorecard and one row per order.

Plan shape: one scan of the lines feeds a median aggregate (exact, see
``operators.quantiles``), a shuffle by lane for the scorecard, and a shuffle by
order id for the first line of each order. The scorecard is stored, so that Spark
knows its size and broadcasts it onto the orders when it is small. Jobs that need
neither medians nor lane ids skip both.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from lanewatch.functions.nulls import is_missing, present_number
from lanewatch.operators import cleaning, lanes as lane_ops, orders as order_ops
from lanewatch.schemas import CLEAN_LANES, CLEAN_ORDERS, LABEL_COLUMNS, LANE, MEDIAN_COLUMNS
from lanewatch.session import run_dir
from lanewatch.sources.csv import path_exists, read_clean_csv, read_raw_export, write_clean_csv
from lanewatch.sources.tables import read_table

log = logging.getLogger(__name__)

LANES_OUTPUT = "suppliers_clean"
ORDERS_OUTPUT = "orders_clean"
EXPORT_LINES = "export_lines"


@dataclass
class Preprocessed:
    clean: DataFrame
    lanes: DataFrame
    lane_count: int
    orders: DataFrame
    medians: dict


def preprocess(raw: DataFrame, medians: dict | None = None) -> Preprocessed:
    """Clean lines, the numbered lane scorecard and the cleaned orders.

    Eager steps: the medians and the scorecard, which is stored. The orders stay a lazy plan.
    """
    clean = cleaning.clean_order_lines(raw, medians)
    lanes, n = lane_ops.sized_lanes(lane_ops.lane_scorecard(clean.lines))
    firsts = order_ops.first_line_per_order(clean.lines)
    orders = order_ops.project_orders(lane_ops.attach_lane_id(firsts, lanes))
    return Preprocessed(clean.lines, lanes, n, orders, clean.medians)


def run_preprocess(raw: DataFrame, out_dir: str, bom: bool = True) -> dict:
    """The preprocessing job: write both cleaned tables with a header, report the run.

    Returns the report: lines dropped (missing fields, bad dates), medians,
    orders, lanes, late percentage and mean delay.
    """
    spark = raw.sparkSession
    rejected = raw.agg(*cleaning.rejection_counts(raw)).first().asDict()
    result = preprocess(raw)
    write_clean_csv(result.lanes, f"{out_dir}/{LANES_OUTPUT}", bom=bom)
    write_clean_csv(result.orders, f"{out_dir}/{ORDERS_OUTPUT}", bom=bom)
    orders = read_clean_csv(spark, f"{out_dir}/{ORDERS_OUTPUT}", CLEAN_ORDERS)
    lanes = read_clean_csv(spark, f"{out_dir}/{LANES_OUTPUT}", CLEAN_LANES)
    summary = order_ops.order_summary(orders, lanes).first().asDict()
    report = {**rejected, "medians": result.medians, **summary, "output": out_dir}
    log.info("preprocess: %s", report)
    return report


def run_preprocess_export(spark: SparkSession, path: str, out_dir: str) -> dict:
    """The preprocessing job on a raw CSV export; the report also names the known headers it lacks.

    The export is parsed once, into a typed table beside the outputs that all later steps read.
    """
    lines, absent = read_raw_export(spark, path)
    lines.write.mode("errorifexists").parquet(f"{out_dir}/{EXPORT_LINES}")
    return run_preprocess(spark.read.parquet(f"{out_dir}/{EXPORT_LINES}"), out_dir) | {"absent_headers": absent}


def preprocess_export(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned orders, one row each, from a raw CSV export with its columns in any order."""
    out_dir = out_dir or run_dir(spark, "preprocess_export")
    run_preprocess_export(spark, path, out_dir)
    return read_clean_csv(spark, f"{out_dir}/{ORDERS_OUTPUT}", CLEAN_ORDERS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def drop_incomplete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with order id, both dates and both day counts present; logs the dropped count."""
    raw = _lines(spark, data_dir)
    dropped = raw.agg(F.count_if(cleaning.missing_critical(raw)).alias("n")).first()["n"]
    log.info("drop_incomplete_lines: %d lines dropped", dropped)
    return cleaning.drop_incomplete_lines(raw).select(
        "line_id", "file_row", "order_id", "order_date", "ship_date", "ship_days_real", "ship_days_sched")


def impute_line_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact fill medians and the number of lines each fills."""
    kept = cleaning.drop_incomplete_lines(_lines(spark, data_dir))
    medians = cleaning.median_fill_values(kept)
    filled = kept.agg(*[F.count_if(is_missing(kept, c)).alias(c) for c in MEDIAN_COLUMNS]).first()
    rows = [(c, medians[c], filled[c]) for c in MEDIAN_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, median double, lines_filled bigint")


def fill_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.drop_incomplete_lines(_lines(spark, data_dir))
    return cleaning.fill_unknown_labels(kept).select("line_id", "file_row", *LABEL_COLUMNS)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cleaning.with_parsed_dates(cleaning.drop_incomplete_lines(_lines(spark, data_dir)))
    dropped = kept.agg(F.count_if(cleaning.bad_dates()).alias("n")).first()["n"]
    log.info("parse_order_dates: %d lines dropped for dates", dropped)
    return kept.where(~cleaning.bad_dates()).select("line_id", "file_row", "order_ts", "ship_ts")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(_lines(spark, data_dir)).lines


def _unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines whose numeric gaps stay open, for jobs that don't read those columns."""
    return cleaning.clean_order_lines(_lines(spark, data_dir), medians={}).lines


def derive_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).select(
        "line_id", "file_row", "order_id", "delay_days", "is_delayed", "order_year", "order_month", "quantity")


def lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_ops.lane_scorecard(_clean(spark, data_dir))


def first_line_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.first_line_per_order(_unfilled(spark, data_dir)).select("order_id", "line_id", "file_row")


def attach_lane_id(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    lanes, _ = lane_ops.sized_lanes(lane_ops.lane_scorecard(clean))
    return lane_ops.attach_lane_id(clean, lanes).select("line_id", "file_row", "supplier_id")


def quarantine_rejected_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected lines with their reason, written to a quarantine table and read back."""
    out_dir = out_dir or run_dir(spark, "quarantine")
    rejected = cleaning.rejected_lines(_lines(spark, data_dir))
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected_lines")
    return spark.read.parquet(f"{out_dir}/rejected_lines").select("line_id", "file_row", "order_id", "reason")


def exact_copy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exact_copies(_lines(spark, data_dir))


def preprocess_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole preprocessing job; returns the cleaned orders as written."""
    out_dir = out_dir or run_dir(spark, "preprocess")
    run_preprocess(_lines(spark, data_dir), out_dir)
    return read_clean_csv(spark, f"{out_dir}/{ORDERS_OUTPUT}", CLEAN_ORDERS)


def preprocess_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _unfilled(spark, data_dir)
    return order_ops.order_summary(order_ops.first_line_per_order(clean), clean.select(*LANE).distinct())


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first clean line of each order, without medians and lane ids."""
    return order_ops.first_line_per_order(_unfilled(spark, data_dir))


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.monthly_delay_trend(_orders(spark, data_dir))


def late_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.late_flag_agreement(_orders(spark, data_dir))


def lane_late_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_ops.late_rate_rollup(_orders(spark, data_dir))


def lane_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    lanes, _ = lane_ops.sized_lanes(lane_ops.lane_scorecard(clean))
    return lane_ops.lane_month_scorecard(lane_ops.attach_lane_id(clean, lanes))


def ship_date_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.ship_date_inconsistencies(_orders(spark, data_dir))


def approx_orders_per_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_ops.distinct_orders_per_lane(_unfilled(spark, data_dir))


def approx_lane_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lane_ops.lane_delay_quantiles(_unfilled(spark, data_dir))


def approx_line_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based fill medians (rank error 1/accuracy) with exact fill counts, in one pass."""
    kept = cleaning.drop_incomplete_lines(_lines(spark, data_dir))
    aggs = []
    for c in MEDIAN_COLUMNS:
        v = F.when(present_number(F.col(c)), F.col(c).cast("double"))
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m_{c}"),
                 F.count_if(is_missing(kept, c)).alias(f"f_{c}")]
    stacked = ", ".join(f"'{c}', m_{c}, f_{c}" for c in MEDIAN_COLUMNS)
    return kept.agg(*aggs).select(F.expr(
        f"stack({len(MEDIAN_COLUMNS)}, {stacked}) AS (column_name, median_estimate, lines_filled)"))


def clean_table_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both cleaned tables as UTF-8 CSV with a byte-order mark, read the orders back."""
    out_dir = out_dir or run_dir(spark, "clean_csv")
    run_preprocess(_lines(spark, data_dir), out_dir, bom=True)
    read_clean_csv(spark, f"{out_dir}/{LANES_OUTPUT}", CLEAN_LANES)
    orders = read_clean_csv(spark, f"{out_dir}/{ORDERS_OUTPUT}", CLEAN_ORDERS)
    return orders.select("order_id", "supplier_id", "order_date_str", "delay_days", "quantity",
                         "product_name", "market")


# -- incremental runs ----------------------------------------------------

def read_bookmark(spark: SparkSession, state_dir: str) -> dt.datetime | None:
    path = f"{state_dir}/bookmark"
    if not path_exists(spark, path):
        return None
    found = [dt.datetime.fromisoformat(r.next_since)
             for r in spark.read.schema("next_since string").json(path).dropna().distinct().collect()]
    return max(found, default=None)


def write_bookmark(spark: SparkSession, state_dir: str, next_since: dt.datetime | None) -> None:
    """Add a bookmark beside the earlier ones, which stay in force if this write stops."""
    value = next_since.isoformat() if next_since else None
    (spark.createDataFrame([(value,)], "next_since string").coalesce(1)
     .write.mode("append").json(f"{state_dir}/bookmark"))


def preprocess_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first incremental run: with a new bookmark folder, every line is new."""
    return preprocess_exports_since(spark, data_dir, run_dir(spark, "new_exports_state"))


def preprocess_exports_since(spark: SparkSession, data_dir: str, state_dir: str, since_ts: dt.datetime | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Preprocess only lines exported after ``since_ts`` (or the bookmark in ``state_dir``).

    Medians, lanes and ids are taken over that subset alone. The outputs are
    written before the bookmark moves to the largest ``extracted_at`` read, so a
    run stopped in between is repeated whole, without skipping or doubling lines.
    """
    out_dir = out_dir or run_dir(spark, "new_exports")
    if since_ts is None:
        since_ts = read_bookmark(spark, state_dir)
    lines = _lines(spark, data_dir)
    if since_ts is not None:
        lines = lines.where(F.col("extracted_at") > F.lit(since_ts))
    latest = lines.agg(F.max("extracted_at")).first()[0]
    run_preprocess(lines, out_dir)
    write_bookmark(spark, state_dir, latest or since_ts)
    return read_clean_csv(spark, f"{out_dir}/{ORDERS_OUTPUT}", CLEAN_ORDERS).select(
        "order_id", "supplier_id", "order_date_str", "delay_days", "is_delayed", "quantity", *LANE)
