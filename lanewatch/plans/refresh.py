"""All three stages in order over a new export, each reading what the previous one published."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from lanewatch.plans.common import DEFAULT_RUN_TS, warehouse_over
from lanewatch.plans.detect import run_detection
from lanewatch.plans.load import load_cleaned
from lanewatch.plans.preprocess import run_preprocess
from lanewatch.session import run_dir
from lanewatch.sources.tables import read_table
from lanewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh(lines: DataFrame, wh: Warehouse, clean_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
            seed: int = 42) -> DataFrame:
    """Preprocess ``lines`` into ``clean_dir``, load the cleaned tables, then rescore the orders.

    Returns one row per stage with what it reported.
    """
    spark = wh.spark
    pre = run_preprocess(lines, clean_dir)
    counts = load_cleaned(wh, clean_dir, run_ts)
    det = run_detection(wh, run_ts, seed)
    rows = [
        ("preprocess", "orders_clean", int(pre["orders"])),
        ("preprocess", "suppliers_clean", int(pre["lanes"])),
        ("load", "lane_scores", int(counts["lane_scores"])),
        ("load", "order_store", int(counts["order_store"])),
        ("detect", "detections", int(det["flagged"])),
    ]
    log.info("refresh: %s", rows)
    return spark.createDataFrame(rows, "stage string, table_name string, row_count bigint")


def refresh_all_stages(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    wh = warehouse_over(spark, data_dir, "refresh")
    return refresh(read_table(spark, data_dir, "order_lines"), wh, run_dir(spark, "refresh_clean"), run_ts)
