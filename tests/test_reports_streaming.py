"""Reports against SQL, and streams against the same computation over the whole table."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewatch.operators import cleaning
from lanewatch.plans import reports
from lanewatch.sources.tables import read_table
from lanewatch.streaming import jobs as streaming

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_k_panels(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    top = reports.report_lane_late_rate(spark, d, k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_risk_summary_shares_sum_to_100(spark, data_root):
    rows = reports.report_risk_summary(spark, f"{data_root}/sf0.001").collect()
    assert [r.risk_level for r in rows] == ["HIGH", "MEDIUM", "LOW", "NORMAL"]
    assert abs(sum(r.share_pct for r in rows) - 100) < 1e-9


def split_lines(spark, data_root, folder, tmp_dir, parts=4):
    """The table split into single Parquet files, one per stream batch."""
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_root}/{folder}/order_lines.parquet")
    os.makedirs(f"{tmp_dir}/src", exist_ok=True)
    for i in range(parts):
        mask = pc.equal(pc.bit_wise_and(table["file_row"], parts - 1), i)
        pq.write_table(table.filter(mask), f"{tmp_dir}/src/order_lines_{i}.parquet")
    return read_table(spark, f"{data_root}/{folder}", "order_lines")


def order_lines_as_folder(data_root, folder, tmp_dir):
    """A data folder whose order_lines.parquet is a folder of four parts, in mixed order."""
    import os
    import shutil
    source = f"{data_root}/{folder}"
    data = f"{tmp_dir}/data"
    os.makedirs(f"{data}/order_lines.parquet")
    for name in ("order_store", "lane_scores", "detections"):
        shutil.copy(f"{source}/{name}.parquet", data)
    table = pq.read_table(f"{source}/order_lines.parquet")
    for i in range(4):
        mask = pc.equal(pc.bit_wise_and(table["file_row"], 3), i)
        pq.write_table(table.filter(mask), f"{data}/order_lines.parquet/part-{i}.parquet")
    return data


def test_status_merge_survives_a_restart(spark, data_root, tmp_dir):
    data = order_lines_as_folder(data_root, "sf0.001", tmp_dir)
    once = sorted(streaming.stream_order_status_upsert(spark, data, f"{tmp_dir}/a").collect())
    again = sorted(streaming.stream_order_status_upsert(spark, data, f"{tmp_dir}/a").collect())
    whole = sorted(streaming.stream_order_status_upsert(spark, f"{data_root}/sf0.001", f"{tmp_dir}/b").collect())
    assert once == again == whole


def test_late_export_audit_equals_batch(spark, data_root, tmp_dir):
    d = f"{data_root}/odd"
    got = streaming.stream_late_export_audit(spark, d, work_dir=tmp_dir)
    want = streaming.late_exports(read_table(spark, d, "order_lines"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_status_upsert_latest_export_wins(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.001"
    got = {r.order_id: r for r in streaming.stream_order_status_upsert(spark, d, work_dir=tmp_dir).collect()}
    news = streaming.latest_news(streaming.delivery_news(read_table(spark, d, "order_lines")))
    for r in news.limit(20).collect():
        assert got[r.order_id].delay_days == r.delay_days and got[r.order_id].delivery_status == r.delivery_status
    stored = read_table(spark, d, "order_store").count()
    assert len(got) >= stored


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Auckland"])
def test_months_close_alike_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        months = spark.createDataFrame([(2026, 1), (2025, 12), (2024, 2)], "order_year int, order_month int")
        closes = [r[0] for r in months.select(F.unix_seconds(streaming.month_close(30))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    import datetime as dt
    firsts = [dt.datetime(*d, tzinfo=dt.timezone.utc) for d in ((2026, 2, 1), (2026, 1, 1), (2024, 3, 1))]
    assert closes == [int((d + dt.timedelta(days=30)).timestamp()) for d in firsts]
