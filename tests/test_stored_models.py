"""Models fitted in one run score in another one that fits nothing."""

import pytest
from pyspark.sql import functions as F
from shillscope.plans import fraud, reviews, training
from shillscope.sources.tables import new_workspace


@pytest.fixture(scope="module")
def txns(spark, sf001):
    return fraud.unique_txns(spark, sf001).drop("card_id", "received_at").cache()


def later(txns):
    return txns.filter(F.col("Time") >= training.TRAINING_SECONDS)


def test_forest_of_one_class_gives_that_class(spark, txns):
    for label in (0, 1):
        ws = new_workspace(spark, "test_one_class")
        training.store_forest(txns.filter(F.col("Class") == label).limit(20), ws)
        assert {r["fraud_proba"] for r in training.score_with_stored_forest(txns.limit(5), ws).collect()} == {float(label)}
    with pytest.raises(ValueError, match="no labelled transactions"):
        training.store_forest(txns.limit(0), new_workspace(spark, "test_no_rows"))


@pytest.fixture(scope="module")
def anomaly_model(spark, sf001):
    ws = new_workspace(spark, "test_anomaly_model")
    training.fit_anomaly_model_until(spark, sf001, "2024-07-01 00:00:00", ws)
    return ws


def test_products_score_alike_alone_and_together(spark, sf001, anomaly_model):
    features = reviews.product_features(spark, sf001).cache()
    score = lambda rows: {r["product_id"]: r for r in training.score_with_stored_anomaly_model(spark, rows, anomaly_model).collect()}
    together, some = score(features), score(features.orderBy("product_id").limit(4))
    assert set(together) == {r["product_id"] for r in features.collect()}
    cutoff = spark.read.parquet(f"{anomaly_model}/anomaly_model").first()["cutoff"]
    for product, row in together.items():
        assert row["is_anomaly"] == int(row["raw_score"] < cutoff) and 0 <= row["temporal_score"] <= 1
    for product, row in some.items():
        assert (row["raw_score"], row["is_anomaly"]) == (together[product]["raw_score"], together[product]["is_anomaly"])


def test_stored_scores_equal_those_of_the_fitting_run(spark, anomaly_model):
    fitted = spark.read.parquet(f"{anomaly_model}/anomaly_scores")
    again = training.score_with_stored_anomaly_model(spark, spark.read.parquet(f"{anomaly_model}/product_features"), anomaly_model)
    assert again.exceptAll(fitted).count() == fitted.exceptAll(again).count() == 0


def test_missing_parts_of_an_anomaly_model_are_clear_errors(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError, match="anomaly_model"):
        training.score_with_stored_anomaly_model(spark, None, str(tmp_path))
    with pytest.raises(ValueError, match="crawled before"):
        training.fit_anomaly_model_until(spark, sf001, "2001-01-01 00:00:00", new_workspace(spark, "test_no_products"))
