"""Text, headers and bookmarks that a careless reader would damage."""

import datetime as dt

from lanewatch.operators.cleaning import select_known_headers
from lanewatch.plans.preprocess import read_bookmark, write_bookmark
from lanewatch.schemas import RAW_HEADERS


def test_headers_match_by_exact_case(spark):
    header, name = next(iter(RAW_HEADERS.items()))
    raw = spark.createDataFrame([("wrong", "right")], [header.swapcase(), header])
    shaped, _ = select_known_headers(raw)
    assert shaped.columns == [name] and shaped.first()[0] == "right"


def test_latest_bookmark_counts(spark, tmp_dir):
    assert read_bookmark(spark, tmp_dir) is None
    for day in (3, 5, 4):
        write_bookmark(spark, tmp_dir, dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc))
    assert read_bookmark(spark, tmp_dir).day == 5
