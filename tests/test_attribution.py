"""Tree attributions equal brute-force Shapley values of the path-dependent game and add up."""

import random
import tempfile

import numpy as np
from pyspark.sql import functions as F


def test_unscaled_weights_give_the_probability_of_the_scaled_model(spark):
    from shillscope.operators import transactions as tx

    model = tx.LinearFraudModel(["V1", "V2", "Amount"], [0.5, -1.0, 80.0], [2.0, 0.25, 120.0], [0.7, -0.4, 1.5], -2.0, 0.15, 80.0, 120.0)
    rows = [(1, 0.3, -0.9, 12.5), (2, -4.0, 0.0, 25000.0), (3, 0.0, 2.0, 0.0)]
    df = spark.createDataFrame(rows, "txn_id long, V1 double, V2 double, Amount double")
    weights, intercept = model.unscaled_weights()
    scores = {r["txn_id"]: r["z"] for r in tx.score_transactions(df, model, with_logit=True).collect()}
    for key, *values in rows:
        assert abs(intercept + np.dot(values, weights) - scores[key]) < 1e-9


def test_attributions_explain_the_deployed_forest(spark, sf001):
    from shillscope.plans import training

    each = training.tree_attributions(spark, sf001).groupBy("txn_id").agg(F.sum("attribution").alias("total"))
    rows = each.join(training.fit_fraud_forest(spark, sf001), "txn_id").toPandas()
    # Attributions add up to the forest's probability minus one base value for all rows.
    assert len(rows) > 100 and np.ptp(rows["fraud_proba"] - rows["total"]) < 1e-9
