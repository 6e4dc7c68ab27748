"""Streams over tables in several files: any split gives the same result, and a stopped run goes on."""

import os

import pytest
from pyspark.sql import functions as F

from shillscope.plans import fraud, reviews, streams
from shillscope.streaming import jobs

PARTS = 4


def split_table(spark, source, folder, name, seed):
    """Copy a table into a folder of PARTS files with shuffled rows, as hidden files first."""
    rows = spark.read.parquet(f"{source}/{name}.parquet").orderBy(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
    held = folder / "held"
    rows.repartition(PARTS).write.parquet(str(held))
    table = folder / f"{name}.parquet"
    table.mkdir()
    return table, sorted(held.glob("part-*"))


def deliver(table, files):
    for i, file in enumerate(files):
        os.link(file, table / f"{file.stem}.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_minute_counts_do_not_depend_on_files(spark, sf001, tmp_path, seed, monkeypatch):
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    table, files = split_table(spark, sf001, tmp_path, "card_txns", seed)
    deliver(table, files[::-1])
    got = {tuple(r) for r in streams.transaction_rate_per_minute(spark, str(tmp_path)).collect()}
    txns = fraud.unique_txns(spark, sf001)
    event = F.timestamp_add("SECOND", F.col("Time"), F.lit(jobs.EPOCH).cast("timestamp_ntz"))
    on_time = txns.filter(F.col("received_at") <= event + F.expr("INTERVAL 1 hour"))
    minutes = on_time.groupBy(F.date_trunc("minute", event).cast("timestamp_ntz").alias("m")).count()
    assert got == {(r["m"], r["count"], r["count"] / 60) for r in minutes.collect()}


def test_minutes_are_released_only_when_no_countable_row_can_come(spark, tmp_path, monkeypatch):
    """Rows come in order of arrival; the second one is on time though three newer ones were read."""
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    at = lambda t: F.timestamp_add("SECOND", F.lit(t), F.lit(jobs.EPOCH).cast("timestamp_ntz"))
    table = tmp_path / "card_txns.parquet"
    for i, (time, received) in enumerate([(7200, 7200), (3700, 7250), (90000, 90000), (10, 90001)]):
        row = spark.range(1).select(F.lit(i).cast("long").alias("txn_id"), F.lit(time).cast("long").alias("Time"), at(received).alias("received_at"))
        row.coalesce(1).write.mode("append").parquet(str(table))
    result = jobs.txn_rate_stream(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "progress"), disorder="10 minutes")
    assert sorted(r["window_start"].strftime("%d %H:%M") for r in result.collect()) == ["01 01:01", "01 02:00", "02 01:00"]


@pytest.mark.parametrize(
    "job, name, drop",
    [
        (streams.review_feed_stream_ingest, "review_feed", ["review_id"]),
        (streams.product_daily_counts_stream, "review_feed", []),
        (streams.score_card_txn_stream, "card_txns", []),
        (streams.score_request_stream, "score_requests", []),
        (streams.transaction_rate_per_minute, "card_txns", []),
    ],
)
def test_a_stopped_stream_goes_on(spark, sf001, tmp_path, job, name, drop):
    """One file, then a stop, then the others: nothing is lost or repeated."""
    table, files = split_table(spark, sf001, tmp_path, name, 3)
    os.symlink(f"{sf001}/fraud_model.parquet", tmp_path / "fraud_model.parquet")
    progress = str(tmp_path / "progress")
    deliver(table, files[:1])
    first = job(spark, str(tmp_path), progress).count()
    deliver(table, files[1:])
    resumed = job(spark, str(tmp_path), progress).drop(*drop)
    again = job(spark, str(tmp_path), progress).drop(*drop)
    whole = job(spark, sf001).drop(*drop)
    rounded = lambda df: df.select([F.round(c, 9).alias(c) if t == "double" else c for c, t in df.dtypes])
    assert 0 < first < resumed.count() == again.count() == whole.count()
    assert rounded(resumed).exceptAll(rounded(whole)).count() == 0


def test_streamed_reviews_equal_the_batch_job(spark, sf001):
    streamed = streams.review_feed_stream_ingest(spark, sf001)
    batch = reviews.ingest_review_feed(spark, sf001)
    assert streamed.select("review_id").distinct().count() == streamed.count() == batch.count()
    columns = [c for c in batch.columns if c != "review_id"]
    assert streamed.select(columns).exceptAll(batch.select(columns)).count() == 0
