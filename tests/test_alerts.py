"""Rings of accounts, changed risk levels and the drill-down into flagged products."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shillscope.operators import temporal as tmp
from shillscope.operators.graph import connected_components
from shillscope.plans import reviews, training


def union_find(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {x: top(x) for x in list(parent)}


def test_components_equal_union_find(spark):
    """Chains, stars, loops, repeated links and links without an end."""
    r = random.Random(2)
    chain = [f"c{i:03d}" for i in range(150)]
    r.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [("hub", f"s{i}") for i in range(300)] + [(f"n{r.randrange(200)}", f"n{r.randrange(200)}") for _ in range(120)]
    links += links[:20] + [("self", "self"), ("c001", None), (None, None)]
    got = {row["node"]: row["component"] for row in connected_components(spark.createDataFrame(links, "x string, y string")).collect()}
    assert got == union_find([(a, b) for a, b in links if a and b and a != b])
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rings_equal_union_find(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    posts = defaultdict(Counter)
    for row in reviews.clean_feed(spark, data, with_ids=False).filter("reviewer_id IS NOT NULL").collect():
        if len(row["text_clean"].split(" ")) > 5:
            posts[row["text_clean"]][row["reviewer_id"]] += 1
    shared = [c for c in posts.values() if len(c) > 1]
    rings = union_find([(min(c), x) for c in shared for x in c])
    sizes, own = Counter(rings.values()), sum(shared, Counter())
    got = {tuple(r) for r in reviews.reviewer_rings(spark, data).collect()}
    assert got == {(x, ring, sizes[ring], own[x]) for x, ring in rings.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_level_changes_compare_two_states_of_the_feed(spark, data_root, folder, tmp_path):
    data = os.path.join(data_root, folder)
    since = F.lit(reviews.CHANGES_SINCE).cast("timestamp_ntz")
    feed = spark.read.parquet(f"{data}/review_feed.parquet")
    feed.filter(F.col("crawled_at") < since).write.parquet(str(tmp_path / "review_feed.parquet"))
    os.symlink(f"{data}/text_model_terms.parquet", tmp_path / "text_model_terms.parquet")
    before = {r["product_id"]: (r["risk_level"], r["hype_score"]) for r in reviews.fuse_hype_scores(spark, str(tmp_path)).collect()}
    now = {r["product_id"]: (r["risk_level"], r["hype_score"]) for r in reviews.fuse_hype_scores(spark, data).collect()}
    new = reviews.clean_feed(spark, data, with_ids=False).filter(F.col("crawled_at") >= since)
    new = Counter(r["product_id"] for r in new.collect())
    want = {p: (before.get(p, (None,) * 2), state, new[p]) for p, state in now.items() if p not in before or before[p][0] != state[0]}
    got = {r["product_id"]: ((r["level_before"], r["score_before"]), (r["level_now"], r["score_now"]), r["new_reviews"]) for r in reviews.risk_level_changes(spark, data).collect()}
    assert got and got == want


def test_drilldown_has_all_days_of_flagged_products(spark, sf001):
    got = training.product_anomaly_drilldown(spark, sf001).cache()
    flagged = {r["product_id"]: r["temporal_score"] for r in training.detect_temporal_anomalies(spark, sf001).filter("is_anomaly = 1").collect()}
    assert {(r["product_id"], r["temporal_score"]) for r in got.collect()} == set(flagged.items())
    clean = reviews.clean_feed(spark, sf001, with_ids=False)
    daily = tmp.daily_counts(clean).filter(F.col("product_id").isin(list(flagged)))
    marks = lambda df, name: df.select("product_id", "day", F.lit(True).alias(name))
    want = daily.join(reviews.product_review_trend(spark, sf001).drop("cnt"), ["product_id", "day"])
    for name, days in (("is_burst", tmp.burst_days(daily)), ("is_spike", tmp.trend_spikes(daily))):
        want = want.join(marks(days, name), ["product_id", "day"], "left").withColumn(name, F.coalesce(name, F.lit(False)))
    assert {tuple(r) for r in got.drop("temporal_score").collect()} == {tuple(r) for r in want.collect()}
