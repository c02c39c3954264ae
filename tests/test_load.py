"""Conforming, merging, key checks and publishing of the stored tables."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lanewatch.operators import constraints, conform, upsert as up
from lanewatch.plans import load
from lanewatch.schemas import CLEAN_LANES, CLEAN_ORDERS, LANE_SCORES, ORDER_STORE, ORDER_UPDATE_COLUMNS

RUN = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
EARLIER = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def clean_order(**kw):
    base = dict(order_id=10, supplier_id=1, order_date_str="2018-01-31", ship_date_str="2018-02-03",
                ship_days_real=3.0, ship_days_sched=4.0, delay_days=-1.0, is_delayed=0, late_delivery_risk=0,
                delivery_status="Shipping on time", order_status="COMPLETE", quantity=1.0, discount_rate=0.04,
                profit_ratio=0.3, product_name="Brake pad", category_name="Brakes", market="Europe",
                order_region="West", shipping_mode="Standard", order_year=2018, order_month=1)
    base.update(kw)
    return tuple(base[f.name] for f in CLEAN_ORDERS)


def orders_df(spark, *rows):
    return spark.createDataFrame(list(rows), CLEAN_ORDERS)


def test_conform_orders_lenient(spark):
    rows = [clean_order(order_id=1, quantity=3.7), clean_order(order_id=2, quantity=-3.7),
            clean_order(order_id=3, quantity=float("nan"), late_delivery_risk=None),
            clean_order(order_id=4, quantity=None, product_name="x" * 201, delivery_status="")]
    got = {r.order_id: r for r in conform.conform_orders(orders_df(spark, *rows)).collect()}
    assert [got[i].quantity for i in (1, 2, 3, 4)] == [3, -3, 0, 0]
    assert got[3].late_delivery_risk == 0
    assert len(got[4].product_name) == 200 and got[4].delivery_status is None
    assert got[1].order_date == dt.date(2018, 1, 31)


def test_conform_orders_fails_on_decimal_overflow(spark):
    df = conform.conform_orders(orders_df(spark, clean_order(discount_rate=12345.0)))
    with pytest.raises(PySparkException):
        df.collect()


def test_conform_lanes_strict(spark):
    good = spark.createDataFrame([(1, "Europe" * 30, "West", "Standard", 3, 1.005, 66.665, 2.83)], CLEAN_LANES)
    row = conform.conform_lanes(good).first()
    assert len(row.market) == 100 and str(row.avg_delay_days) == "1.01" and str(row.late_rate) == "66.67"
    bad = spark.createDataFrame([(None, "Europe", "West", "Standard", 3, 1.0, 50.0, 2.0)], CLEAN_LANES)
    with pytest.raises(PySparkException):
        conform.conform_lanes(bad).collect()


def stored_orders(spark):
    src = conform.conform_orders(orders_df(spark, clean_order(order_id=10), clean_order(order_id=11, quantity=2.5)))
    return up.upsert(spark.createDataFrame([], ORDER_STORE), src, ["order_id"], ORDER_UPDATE_COLUMNS, EARLIER,
                     schema=ORDER_STORE)


def test_upsert_updates_only_listed_columns(spark):
    target = stored_orders(spark)
    source = conform.conform_orders(orders_df(
        spark, clean_order(order_id=10, delay_days=5.0, quantity=9.0, delivery_status=None),
        clean_order(order_id=14)))
    merged = {r.order_id: r for r in up.upsert(target, source, ["order_id"], ORDER_UPDATE_COLUMNS, RUN).collect()}
    assert sorted(merged) == [10, 11, 14]
    assert float(merged[10].delay_days) == 5.0 and merged[10].quantity == 1
    assert merged[10].delivery_status is None
    assert merged[10].created_at.astimezone(dt.timezone.utc) == EARLIER
    assert merged[14].created_at.astimezone(dt.timezone.utc) == RUN
    assert merged[11].quantity == 2


def test_upsert_twice_equals_once(spark):
    target = stored_orders(spark)
    source = conform.conform_orders(orders_df(spark, clean_order(order_id=10, delay_days=5.0), clean_order(order_id=14)))
    once = up.upsert(target, source, ["order_id"], ORDER_UPDATE_COLUMNS, RUN)
    twice = up.upsert(once, source, ["order_id"], ORDER_UPDATE_COLUMNS, RUN)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_repeated_source_key_inserts_first_updates_last(spark):
    target = spark.createDataFrame([], ORDER_STORE)
    rows = [clean_order(order_id=20, delay_days=1.0, quantity=4.0), clean_order(order_id=20, delay_days=7.0, quantity=9.0)]
    source = conform.conform_orders(orders_df(spark, *rows)).withColumn("_pos", F.monotonically_increasing_id())
    row = up.upsert(target, source, ["order_id"], ORDER_UPDATE_COLUMNS, RUN, order_col="_pos").first()
    assert float(row.delay_days) == 7.0 and row.quantity == 4


def lanes_table(spark):
    return spark.createDataFrame([(1, "Europe", "West", "Standard", 3, None, None, None, EARLIER),
                                  (2, "Unknown", "West", "First", 1, None, None, None, EARLIER)],
                                 LANE_SCORES).withColumns({c: F.lit(1).cast(t) for c, t in
                                                           [("avg_delay_days", "decimal(10,2)"),
                                                            ("late_rate", "decimal(6,2)"),
                                                            ("avg_quantity", "decimal(10,2)")]})


def test_stable_ids_keep_known_lanes(spark):
    fresh = spark.createDataFrame([(1, "Africa", "East", "First", 1, 0.0, 0.0, 1.0),
                                   (2, "Europe", "West", "Standard", 4, 2.0, 50.0, 2.0),
                                   (3, "Unknown", "West", "First", 1, 1.0, 100.0, 2.0)], CLEAN_LANES)
    merged = up.upsert_lanes_by_label(lanes_table(spark), conform.conform_lanes(fresh), RUN)
    ids = {(r.market, r.order_region, r.shipping_mode): (r.supplier_id, r.total_orders) for r in merged.collect()}
    assert ids == {("Europe", "West", "Standard"): (1, 4), ("Unknown", "West", "First"): (2, 1),
                   ("Africa", "East", "First"): (3, 1)}
    again = up.upsert_lanes_by_label(merged, conform.conform_lanes(fresh), RUN)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_orphan_is_reported(spark):
    lanes = lanes_table(spark)
    orders = conform.conform_orders(orders_df(spark, clean_order(order_id=1, supplier_id=None),
                                              clean_order(order_id=2, supplier_id=1)))
    found = constraints.store_violations(lanes, orders, None).collect()
    assert [(r.table_name, r.kind, r.key_value, r.rows) for r in found] == [("order_store", "orphan", 0, 1)]
    with pytest.raises(constraints.ConstraintViolation):
        constraints.assert_no_violations(constraints.store_violations(lanes, orders, None))


def test_repeated_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "supplier_id long")
    got = sorted((r.kind, r.key_value, r.rows) for r in constraints.key_violations(df, "lane_scores", "supplier_id").collect())
    assert got == [("null_key", None, 1), ("repeated_key", 1, 2)]


def test_lane_merge_keeps_stored_labels(spark):
    fresh = spark.createDataFrame([(1, "Africa", "East", "First", 9, 1.5, 50.0, 2.0), (3, "Asia", "East", "First", 4, 0.0, 0.0, 1.0)], CLEAN_LANES)
    got = {r.supplier_id: r for r in load.merge_lanes(lanes_table(spark), fresh, RUN).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1].market, got[1].total_orders, float(got[1].avg_delay_days)) == ("Europe", 9, 1.5)
    assert (got[2].total_orders, got[3].market) == (1, "Asia")


def folders(wh, name="order_store"):
    return {int(bucket): parts for bucket, parts in wh.tables()[name]["parts"].items()}
