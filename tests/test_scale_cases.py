"""Cases that only show on large or unusual inputs. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from shillscope.operators import temporal
from shillscope.sources.tables import read_table
from shillscope.streaming.jobs import stream_review_id, table_stream


def test_gap_of_129_years_does_not_overflow(spark):
    rows = [("P1", dt.date(1970, 1, 1), 5.0), ("P1", dt.date(2099, 1, 1), 4.0)]
    reviews = spark.createDataFrame(rows, "product_id string, date date, rating double")
    features = temporal.product_features(reviews).collect()
    assert len(features) == 1


def test_stream_reads_every_file_of_a_table_folder(spark, sf001, tmp_path):
    table = read_table(spark, sf001, "card_txns")
    table.repartition(4).write.parquet(f"{tmp_path}/card_txns.parquet")
    query = (
        table_stream(spark, str(tmp_path), "card_txns", files_per_batch=2)
        .select("txn_id")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{tmp_path}/progress")
        .trigger(availableNow=True)
        .start(f"{tmp_path}/out")
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == table.count()


def test_stream_review_ids_use_the_whole_hash(spark):
    row = spark.range(1).select(stream_review_id(F.lit("file"), F.lit(3).cast("long")).alias("id")).first()
    assert len(row["id"]) == len("s") + 16 + len("-3")
