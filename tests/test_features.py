"""Product features on hand-built reviews, against values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shillscope.operators import temporal as tmp
from shillscope.operators.transactions import request_rejection


@pytest.fixture(scope="module")
def reviews(spark):
    rows = []

    def add(product, day, n, rating):
        for _ in range(n):
            rows.append((product, dt.datetime(2024, 1, day, 10), float(rating)))

    for day, n in [(1, 1), (2, 1), (4, 1), (5, 2)]:
        add("A", day, n, 3)
    add("A", 10, 10, 5)
    add("B", 1, 1, 4)
    for day, n in [(1, 1), (2, 1), (3, 1), (4, 1), (5, 3)]:
        add("C", day, n, 5)
    rows.append((None, dt.datetime(2024, 1, 1), 5.0))
    return spark.createDataFrame(rows, "product_id string, date timestamp_ntz, rating double")


def test_product_features(reviews):
    got = {r.product_id: r.asDict() for r in tmp.product_features(reviews).collect()}
    assert set(got) == {"A", "B", "C"}
    a, b, c = got["A"], got["B"], got["C"]
    assert (a["total_reviews"], a["daily_mean"], a["daily_std"], a["daily_max"]) == (15, 3.0, 3.5214, 10)
    assert (a["daily_cv"], a["review_velocity"], a["burst_days"], a["burst_ratio"]) == (1.1738, 1.5, 1, 0.2)
    assert (a["inter_gap_mean"], a["inter_gap_std"], a["rating_std"], a["five_star_pct"]) == (2.25, 1.893, 0.9428, 0.6667)
    assert (b["daily_std"], b["daily_cv"], b["inter_gap_mean"], b["inter_gap_std"], b["rating_std"]) == (0, 0, 0, 0, 0)
    assert (c["daily_mean"], c["daily_std"], c["daily_cv"], c["review_velocity"]) == (1.4, 0.8, 0.5714, 1.4)
    assert (c["burst_days"], c["inter_gap_mean"], c["five_star_pct"]) == (0, 1.0, 1.0)


def test_trend_and_spikes(reviews):
    daily = tmp.daily_counts(reviews)
    trend = [r.rolling_mean for r in tmp.review_trend(daily).filter("product_id = 'A'").orderBy("day").collect()]
    assert trend == [1.0, 1.0, 1.0, 1.25, 3.0]
    spikes = {(r.product_id, r.day.day) for r in tmp.trend_spikes(daily).collect()}
    assert ("C", 5) in spikes
    bursts = {(r.product_id, r.day.day) for r in tmp.burst_days(daily).collect()}
    assert bursts == {("A", 10)}


def test_rating_distribution_zero_filled(reviews):
    got = {(r.product_id, r.stars): r.n for r in tmp.rating_distribution(reviews).collect()}
    assert got[("B", 4)] == 1 and got[("B", 5)] == 0 and len(got) == 15


def test_request_times_must_match_to_the_last_character(spark):
    times = [("12:00:00", None), ("12:00:00\n", "bad_time"), ("24:00:00", "bad_time"), (None, "bad_time")]
    df = spark.createDataFrame(times, "txn_time string, expected string")
    for row in df.withColumn("got", request_rejection(F.lit(1.0), F.col("txn_time"))).collect():
        assert row.got == row.expected
