"""Streaming jobs over a data folder.

Each function streams its input table from the folder, runs the streaming query
until everything available is processed, and returns the sink table as it stands
afterwards. ``progress`` names the folder that keeps the table and the query's
checkpoint: a later call with the same folder goes on where the last one ended or
was stopped, and reads only what is new. Without it, a call starts afresh in a
folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shillscope.plans.fraud import stored_fraud_model
from shillscope.sources.tables import new_workspace
from shillscope.streaming import jobs


def review_feed_stream_ingest(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Clean review_feed as a stream and append it to the clean review table."""
    ws = progress or new_workspace(spark, "review_feed_stream_ingest")
    return jobs.ingest_review_stream(spark, data_dir, f"{ws}/clean_reviews", f"{ws}/_checkpoint")


def product_daily_counts_stream(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Per-product daily counts kept current while the review feed streams in."""
    ws = progress or new_workspace(spark, "product_daily_counts_stream")
    return jobs.daily_count_stream(spark, data_dir, f"{ws}/daily_counts", f"{ws}/_checkpoint")


def score_card_txn_stream(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Card transactions scored as they arrive, replays dropped."""
    ws = progress or new_workspace(spark, "score_card_txn_stream")
    model = stored_fraud_model(spark, data_dir)
    return jobs.txn_score_stream(spark, data_dir, model, f"{ws}/scored_txns", f"{ws}/_checkpoint")


def score_request_stream(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Analyst scoring requests validated, deduplicated and scored as they arrive."""
    ws = progress or new_workspace(spark, "score_request_stream")
    model = stored_fraud_model(spark, data_dir)
    return jobs.request_score_stream(
        spark, data_dir, model, f"{ws}/request_scores", f"{ws}/quarantine", f"{ws}/_checkpoint"
    )


def transaction_rate_per_minute(spark: SparkSession, data_dir: str, progress: str | None = None) -> DataFrame:
    """Transactions per event-time minute from the transaction stream, late rows excluded."""
    ws = progress or new_workspace(spark, "transaction_rate_per_minute")
    return jobs.txn_rate_stream(spark, data_dir, f"{ws}/rates", f"{ws}/_checkpoint")
