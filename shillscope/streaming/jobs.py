"""Structured Streaming jobs over the review feed, card transactions and scoring requests.

Every job reads its table as a file stream, keeps progress in a checkpoint
folder and writes through a sink that tolerates replays, so a stop and restart
neither loses nor repeats rows:

* append-only results go to the Parquet file sink, whose commit log makes each
  micro-batch land exactly once;
* stateful aggregations run in update mode and ``foreachBatch`` writes each batch's
  changed rows to a folder named after the batch id (overwritten on replay); the
  current table is the newest version of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shillscope.functions.normalize import epoch_seconds_to_ntz
from shillscope.operators import transactions as tx
from shillscope.operators.cleaning import clean_reviews
from shillscope.operators.temporal import daily_counts
from shillscope.sources.tables import SOURCE_FILE, SOURCE_ROW

BATCH_COL = "_batch_id"


#: Files read in one micro-batch at most, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 256


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one table, stored as one Parquet file or a folder of them, with scan positions."""
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
        .parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")
    )
    return stream.select(
        "*", F.col("_metadata.file_path").alias(SOURCE_FILE), F.col("_metadata.row_index").alias(SOURCE_ROW)
    )


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def versioned_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: each batch's rows land in <path>/_batch_id=<id>, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def latest_versions(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest row per key across all batch folders of a versioned sink."""
    versions = spark.read.parquet(path)
    newest = versions.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in columns if c not in keys]), BATCH_COL).alias("_v"))
    return newest.select(*keys, "_v.*")


def stream_review_id(file_col: Column, row_col: Column) -> Column:
    """A review id unique per input row: hash of the source file plus the row index."""
    return F.format_string("s%016x-%d", F.xxhash64(file_col), row_col)


def ingest_review_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Clean review_feed as a stream and append to the clean review table at ``out``."""
    raw = table_stream(spark, data_dir, "review_feed")
    clean = clean_reviews(raw, with_ids=False, keep_position=True)
    rows = clean.select(
        stream_review_id(F.col(SOURCE_FILE), F.col(SOURCE_ROW)).alias("review_id"),
        *[c for c in clean.columns if c not in (SOURCE_FILE, SOURCE_ROW)],
    )
    run_available(rows.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def daily_count_stream(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Per (product, day) counts kept current in streaming state, late reviews included."""
    clean = clean_reviews(table_stream(spark, data_dir, "review_feed"), with_ids=False)
    state = daily_counts(clean, with_sums=True).select("product_id", "day", "cnt", "rating_sum")
    run_available(state.writeStream.outputMode("update").foreachBatch(versioned_sink(out)), checkpoint)
    latest = latest_versions(spark, out, ["product_id", "day"], ["product_id", "day", "cnt", "rating_sum"])
    return latest.select("product_id", "day", "cnt", (F.col("rating_sum") / F.col("cnt")).alias("rating_mean"))


def txn_score_stream(spark: SparkSession, data_dir: str, model: tx.LinearFraudModel, out: str, checkpoint: str) -> DataFrame:
    """Score card transactions as they arrive; a replayed txn_id never scores twice."""
    txns = table_stream(spark, data_dir, "card_txns").drop(SOURCE_FILE, SOURCE_ROW)
    scored = tx.score_transactions(txns.dropDuplicates(["txn_id"]), model)
    run_available(scored.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


REQUEST_COLUMNS = [
    "request_id",
    "fraud_proba",
    "predicted_fraud",
    "risk_tier",
    "risk_pct",
    "high_ip_risk",
    "unusual_location",
    "high_probability",
    "high_amount",
]


def request_score_stream(
    spark: SparkSession, data_dir: str, model: tx.LinearFraudModel, out: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Validate, deduplicate and score analyst requests; failures go to ``quarantine``."""
    reqs = table_stream(spark, data_dir, "score_requests").drop(SOURCE_FILE, SOURCE_ROW)
    unique = reqs.dropDuplicates(["request_id"]).withColumn(
        "reason", tx.request_rejection(F.col("amount"), F.col("txn_time"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = tx.request_as_transaction(batch.filter(F.col("reason").isNull()))
        scored = tx.score_transactions(valid, model, key="request_id", keep=["ip_risk", "geo_distance", "Amount"])
        scored.select(*REQUEST_COLUMNS[:5], *tx.risk_insights(scored)).write.mode("overwrite").parquet(
            f"{out}/{BATCH_COL}={batch_id}"
        )
        batch.filter(F.col("reason").isNotNull()).select("request_id", "reason", "submitted_at").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/{BATCH_COL}={batch_id}")
        batch.unpersist()

    run_available(unique.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(out).select(*REQUEST_COLUMNS)


# Event time origin of card transactions: 2024-09-01 00:00:00 (also as seconds since 1970).
EPOCH = "2024-09-01 00:00:00"
EPOCH_SECONDS = 1725148800


def txn_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out: str,
    checkpoint: str,
    lateness: str = "1 hour",
    width_seconds: int = 60,
    disorder: str | None = None,
) -> DataFrame:
    """Counted transactions and rate per event-time minute; late rows excluded.

    A row is late when it arrives more than ``lateness`` after its own event time, whatever
    was read before it. Files may come in any order, so by default minutes and transaction
    ids stay in the state: a countable row could still turn up for any of them. Where files
    are known to come in order of arrival but for ``disorder`` (such as "10 minutes"), no
    countable row can be older than the newest event by more than lateness and disorder
    together, and older state is released.
    """
    txns = table_stream(spark, data_dir, "card_txns")
    event_ntz = F.timestamp_add("SECOND", F.col("Time"), F.lit(EPOCH).cast("timestamp_ntz"))
    on_time = txns.select(
        "txn_id",
        "received_at",
        event_ntz.alias("event_ntz"),
        F.timestamp_seconds(F.lit(EPOCH_SECONDS) + F.col("Time")).alias("event_time"),
    ).filter(F.col("received_at") <= F.col("event_ntz") + F.expr(f"INTERVAL {lateness}"))
    if disorder:
        on_time = on_time.withWatermark("event_time", f"{lateness} {disorder}")
    counted = (
        on_time.dropDuplicates(["txn_id", "event_time"])
        .groupBy(F.window("event_time", f"{width_seconds} seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(epoch_seconds_to_ntz(F.unix_seconds(F.col("w.start"))).alias("window_start"), "n")
    )
    run_available(counted.writeStream.outputMode("update").foreachBatch(versioned_sink(out)), checkpoint)
    latest = latest_versions(spark, out, ["window_start"], ["window_start", "n"])
    return latest.select("window_start", "n", (F.col("n") / float(width_seconds)).alias("rate_per_sec"))
