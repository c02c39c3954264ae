"""Golden preprocessing case and cleaning edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lanewatch.functions.dates import parse_timestamp
from lanewatch.functions.rounding import round_half_even_exact, round_scaled_half_even
from lanewatch.operators import cleaning, orders as order_ops
from lanewatch.operators.quantiles import exact_quantiles
from lanewatch.plans.preprocess import preprocess
from tests.rows import GOLDEN, lines_frame


def test_golden_case(spark):
    p = preprocess(lines_frame(spark, GOLDEN))
    assert p.medians["quantity"] == 2.5
    lanes = {(r.market, r.order_region, r.shipping_mode): r for r in p.lanes.collect()}
    assert set(lanes) == {("Europe", "West", "Standard"), ("Unknown", "West", "First")}
    eu = lanes[("Europe", "West", "Standard")]
    assert (eu.supplier_id, eu.total_orders, eu.avg_delay_days, eu.late_rate, eu.avg_quantity) == (1, 3, 1.0, 66.67, 2.83)
    un = lanes[("Unknown", "West", "First")]
    assert (un.supplier_id, un.total_orders, un.avg_delay_days, un.late_rate, un.avg_quantity) == (2, 1, 1.0, 100.0, 2.0)
    orders = {r.order_id: r for r in p.orders.collect()}
    assert sorted(orders) == [10, 11, 12]
    assert (orders[10].supplier_id, orders[10].order_date_str, orders[10].delay_days, orders[10].is_delayed) == (1, "2018-01-31", -1.0, 0)
    assert (orders[11].delay_days, orders[11].is_delayed, orders[11].quantity) == (2.0, 1, 2.5)
    assert (orders[12].supplier_id, orders[12].delay_days) == (2, 1.0)
    s = order_ops.order_summary(p.orders, p.lanes).first()
    assert (s.orders, s.lanes, s.late_pct, s.mean_delay_days) == (3, 2, 66.7, 0.67)


def test_result_does_not_depend_on_partitioning(spark):
    base = lines_frame(spark, GOLDEN * 3)
    one = preprocess(base.coalesce(1)).orders.collect()
    many = preprocess(base.repartition(7)).orders.collect()
    assert sorted(one) == sorted(many)


def test_dates_are_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2/30/2018 1:00",), ("13/45/2024 9:00",), ("2/3/2025 25:00",),
                                    ("2/3/2025 9:30",), ("2025-02-03 09:30:00",), (" 2/3/2025 9:30",),
                                    ("002/3/2025 9:30",), ("TBD",)], "s string")
        got = [r.t for r in df.select(parse_timestamp(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = dt.datetime(2025, 2, 3, 9, 30, tzinfo=dt.timezone.utc)
    assert got[:3] == [None, None, None] and got[5:] == [None, None, None]
    assert [g.astimezone(dt.timezone.utc) for g in got[3:5]] == [expected, expected]


def test_rounding_conventions(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (0.25,), (-2.5,)], "x double")
    scaled = [r.y for r in df.select(round_scaled_half_even(F.col("x"), 2).alias("y")).collect()]
    assert scaled[:3] == [0.12, 1.01, 2.68]
    exact = [r.y for r in df.select(round_half_even_exact(F.col("x"), 2).alias("y")).collect()]
    assert exact == [round(v, 2) for v in [0.125, 1.015, 2.675, 0.25, -2.5]]
    ones = [r.y for r in df.select(round_half_even_exact(F.col("x"), 0).alias("y")).collect()]
    assert ones == [round(v) * 1.0 for v in [0.125, 1.015, 2.675, 0.25, -2.5]]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 1.5), [np.nan] * 7])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").union(
        spark.createDataFrame([(None,)], "v double"))
    got = exact_quantiles(df, {"v": [0.0, 0.05, 0.5, 0.73, 1.0]})
    clean = values[~np.isnan(values)]
    for p in [0.0, 0.05, 0.5, 0.73, 1.0]:
        assert got[("v", p)] == np.percentile(clean, p * 100)
    median_of_four = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double"), {"v": [0.5]})
    assert median_of_four[("v", 0.5)] == 2.5


def test_labels_fill_keeps_variants(spark):
    df = lines_frame(spark, [dict(order_id=1, order_date="1/1/2025 1:00", ship_date="1/2/2025 1:00",
                                  ship_days_real=1.0, ship_days_sched=1.0, market=m, order_region="NULL",
                                  shipping_mode="Ground") for m in [" Europe", "EUROPE", "n/a", None]])
    got = [r.market for r in cleaning.fill_unknown_labels(df).orderBy("line_id").collect()]
    assert got == [" Europe", "EUROPE", "Unknown", "Unknown"]


def test_missing_tokens_and_nan_drop_lines(spark):
    rows = [dict(order_id=1, order_date="NA", ship_date="1/2/2025 1:00", ship_days_real=1.0, ship_days_sched=1.0),
            dict(order_id=2, order_date="1/1/2025 1:00", ship_date="1/2/2025 1:00", ship_days_real=float("nan"),
                 ship_days_sched=1.0),
            dict(order_id=3, order_date="1/1/2025 1:00", ship_date="1/2/2025 1:00", ship_days_real=1.0,
                 ship_days_sched=1.0)]
    reasons = {r.order_id: r.reason for r in cleaning.rejected_lines(lines_frame(spark, rows)).collect()}
    assert reasons == {1: "missing_field", 2: "missing_field"}


def test_first_line_ignores_rejected_earlier_line(spark):
    rows = [dict(order_id=5, order_date="junk", ship_date="1/2/2025 1:00", ship_days_real=1.0, ship_days_sched=1.0),
            dict(order_id=5, order_date="1/1/2025 1:00", ship_date="1/2/2025 1:00", ship_days_real=2.0,
                 ship_days_sched=1.0)]
    clean = cleaning.clean_order_lines(lines_frame(spark, rows)).lines
    first = order_ops.first_line_per_order(clean).collect()
    assert [(r.order_id, r.file_row) for r in first] == [(5, 1)]


def test_calendar_fields_ignore_session_time_zone(spark):
    rows = [dict(order_id=1, order_date="1/1/2025 1:00", ship_date="1/31/2025 23:30", ship_days_real=1.0,
                 ship_days_sched=1.0, market="Europe", order_region="West", shipping_mode="Ground")]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        o = preprocess(lines_frame(spark, rows)).orders.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (o.order_year, o.order_month, o.order_date_str, o.ship_date_str) == (2025, 1, "2025-01-01", "2025-01-31")


def test_every_rank_of_extreme_values(spark):
    values = [float("-inf"), -3.0, -3.0, 0.0, 1e-300, 2.5, 2.5, 7e200, float("inf")]
    df = spark.createDataFrame([(v, None) for v in values], "v double, none double").repartition(5)
    ranks = [i / (len(values) - 1) for i in range(len(values))]
    got = exact_quantiles(df, {"none": [0.5], "v": ranks})
    assert [got["v", p] for p in ranks] == values and got["none", 0.5] is None


def test_second_incremental_run_takes_only_new_lines(spark, tmp_dir):
    from lanewatch.plans.preprocess import preprocess_exports_since
    rows = [dict(GOLDEN[0], order_id=i, extracted_at=dt.datetime(2026, 1, i, tzinfo=dt.timezone.utc)) for i in (1, 2, 3)]
    for folder, n in (("early", 2), ("late", 3)):
        lines_frame(spark, rows[:n]).write.parquet(f"{tmp_dir}/{folder}/order_lines.parquet")
    runs = [preprocess_exports_since(spark, f"{tmp_dir}/{folder}", f"{tmp_dir}/state") for folder in ("early", "late")]
    assert [sorted(r.order_id for r in run.collect()) for run in runs] == [[1, 2], [3]]


# -- raw exports -------------------------------------------------------------------

def write_export(path, header, rows, newline="\n"):
    """A Latin-1 CSV export (all values made up)."""
    import csv
    with open(path, "w", encoding="latin-1", errors="replace", newline="") as file:
        csv.writer(file, lineterminator=newline).writerows([header, *rows])
