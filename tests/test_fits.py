"""Fitted models hold to what their jobs promise: the stated optimum, train-only statistics, useful scores."""

import math
import threading

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from shillscope.operators import text_model as tm
from shillscope.operators.ordering import even_partitions
from shillscope.plans import fraud, training


@pytest.fixture
def workspace(tmp_path, monkeypatch):
    """The folder in which the job under test stores its tables."""
    monkeypatch.setattr(training, "new_workspace", lambda spark, job: str(tmp_path))
    return str(tmp_path)


def test_logistic_fit_is_the_optimum(spark, sf001):
    rows = fraud.transaction_features(spark, sf001).filter("Class IS NOT NULL").toPandas()
    coefs = {r["feature"]: r["coef"] for r in training.fit_fraud_logistic(spark, sf001).collect()}
    names = [c for c in rows.columns if c not in ("txn_id", "Class")]
    assert set(coefs) == {*names, "(intercept)"}
    x, y = rows[names].astype(float).fillna(0.0).to_numpy(), rows["Class"].to_numpy(float)
    spread = x.std(0)
    x = (x - x.mean(0)) / np.where(spread > 0, spread, 1)
    weight = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum())
    beta = np.array([coefs[n] for n in names])
    miss = weight * (1 / (1 + np.exp(-(x @ beta + coefs["(intercept)"]))) - y)
    # Both slopes vanish only at the one optimum of 1/2 |beta|^2 + sum(weight * log loss).
    assert np.abs(beta + miss @ x).max() < 1e-3 * len(y) ** 0.5
    assert abs(miss.sum()) < 1e-3 * len(y) ** 0.5


def test_text_classifier_learns_from_train_rows_only(spark, sf001, workspace):
    table = training.fit_text_classifier(spark, sf001).toPandas().set_index("term")
    split = spark.read.parquet(f"{workspace}/text_split")
    train = split.filter("split = 'train'")
    vocabulary = {r["term"]: r["doc_freq"] for r in tm.ngram_vocabulary(train).collect()}
    assert table["doc_freq"].to_dict() == vocabulary
    expected = np.log((1 + train.count()) / (1 + table["doc_freq"])) + 1
    assert np.allclose(table["idf"], expected) and table["intercept"].nunique() == 1
    assert split.groupBy("text_clean").agg({"split": "min"}).join(split, "text_clean").filter("split <> `min(split)`").isEmpty()
    assert spark.read.parquet(f"{workspace}/report_auc").first()["roc_auc"] > 0.6


REVIEW = "review_id string, text_clean string, review_text string, is_fake int"


def test_few_labels_give_way_to_weak_ones(spark, tmp_path):
    # Reviews made up for this test: shouting counts as fake, calm words as genuine.
    loud = [(f"a{i}", "buy now best deal ever", "BUY NOW!!!! BEST DEAL EVER!!!!", -1) for i in range(12)]
    calm = [(f"b{i}", "the handle is solid and the lid closes well after months of use", "The handle is solid and the lid closes well after months of use", 1) for i in range(12)]
    coefs = {r["term"]: r["coef"] for r in training.fit_text_model(spark.createDataFrame(loud + calm, REVIEW), str(tmp_path / "both")).collect()}
    assert coefs["deal"] > 0 > coefs["handle"]
    with pytest.raises(ValueError, match="single class"):
        training.fit_text_model(spark.createDataFrame(calm, REVIEW), str(tmp_path / "one"))


def test_quality_scores_each_row_once(spark, tmp_path):
    scored = spark.sparkContext.accumulator(0)

    @F.udf(VectorUDT())
    def predict(i):
        scored.add(1)
        return Vectors.dense([1 - i / 40, i / 40])

    rows = spark.range(40).select((F.col("id") >= 20).cast("double").alias("label"), predict("id").alias("probability"))
    row = training._quality(rows, "made_up", "test", str(tmp_path)).first()
    assert (row["n"], row["roc_auc"], row["f1"], scored.value) == (40, 1.0, 1.0, 40)


def test_partitions_are_evened_out_when_cores_would_wait(spark):
    cores = spark.sparkContext.defaultParallelism
    for before, after in ((1, 1), (cores, cores), (cores + 1, cores), (8 * cores, 8 * cores)):
        rows = even_partitions(spark.range(0, 1000, 1, before))
        assert rows.rdd.getNumPartitions() == after and rows.count() == 1000
    sizes = even_partitions(spark.range(0, 1000, 1, cores + 1)).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert max(sizes) - min(sizes) <= cores + 1


def test_jobs_side_by_side_share_the_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    assert even_partitions(spark.range(0, 1000, 1, cores), 2).rdd.getNumPartitions() == (cores + 1) // 2


def test_neural_fit_beats_an_even_guess(spark, sf001):
    row = training.fit_fraud_mlp(spark, sf001).first().asDict()
    assert 0 < next(v for n, v in row.items() if "loss" in n) < math.log(2)
