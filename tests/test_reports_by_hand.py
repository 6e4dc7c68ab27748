"""Attributions, scaling, request flags and column defaults against values worked out in plain Python."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from shillscope.operators.cleaning import clean_reviews
from shillscope.operators.temporal import standard_scale
from shillscope.operators.transactions import risk_insights
from shillscope.plans import fraud


def test_attributions_add_up_and_reports_pick_the_largest(spark, sf001):
    each = defaultdict(dict)
    for txn, feature, value in fraud.linear_attributions(spark, sf001).toPandas().itertuples(index=False):
        each[txn][feature] = value
    odds = {r["txn_id"]: math.log(r["fraud_proba"] / (1 - r["fraud_proba"])) for r in fraud.score_card_txns(spark, sf001).collect() if 0 < r["fraud_proba"] < 1 - 1e-9}
    base = [odds[t] - sum(each[t].values()) for t in odds]
    assert len(odds) > 1000 and np.ptp(base) < 1e-5

    importance = {f: np.mean([abs(v[f]) for v in each.values()]) for f in next(iter(each.values()))}
    top = fraud.global_feature_importance(spark, sf001).orderBy("rank").collect()
    assert [r["feature"] for r in top] == sorted(importance, key=importance.get, reverse=True)[:8]
    assert [r["importance"] for r in top] == pytest.approx([importance[r["feature"]] for r in top])


def test_scaled_features_have_mean_zero_and_unit_spread(spark):
    rows = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0), ("c", None, 5.0)], "product_id string, x double, y double")
    got = {(r["product_id"], r["feature"]): r["value"] for r in standard_scale(rows, ["x", "y"]).collect()}
    x = np.array([1.0, 3.0, 0.0])
    assert [got[p, "x"] for p in "abc"] == pytest.approx(((x - x.mean()) / x.std()).tolist())
    assert [got[p, "y"] for p in "abc"] == [0, 0, 0]


def test_request_flags_start_just_above_their_limits(spark):
    rows = [(70.0, 1000.0, 0.79, 2000.0), (70.1, 1000.1, 0.8, 2000.1), (None, None, None, None)]
    df = spark.createDataFrame(rows, "ip_risk double, geo_distance double, fraud_proba double, Amount double")
    assert [tuple(r) for r in df.select(*risk_insights(df)).collect()] == [(False,) * 4, (True,) * 4, (False,) * 4]


def test_missing_review_columns_get_defaults_and_texts_are_found_by_name(spark):
    """The review is made up for the test."""
    raw = spark.createDataFrame([("A lovely kettle, boils fast", "K1")], "`Customer Comment` string, `Shop Product Code` string")
    row = clean_reviews(raw, with_ids=False, default_date=dt.datetime(2024, 1, 2)).first()
    assert (row["review_text"], row["product_id"], row["reviewer_id"], row["rating"]) == ("A lovely kettle, boils fast", "K1", "reviewer_unknown", 3.0)
    assert str(row["date"]).startswith("2024-01-02") and row["is_fake"] == -1  # no verdict known
    with pytest.raises(ValueError, match="review text"):
        clean_reviews(raw.select(raw["Shop Product Code"].alias("sku")), with_ids=False)
