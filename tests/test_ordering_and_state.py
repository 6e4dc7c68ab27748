"""Global numbering, quota splits, decayed state and anomaly normalisation."""

import random

from pyspark.sql import functions as F

from shillscope.operators import anomaly as an
from shillscope.operators.ordering import global_rank, prefix_sums
from shillscope.operators.sequence import decayed_state


def test_global_rank_matches_sort(spark):
    random.seed(1)
    rows = [(i, random.choice([1.0, 2.0, 2.0, None, 3.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, s double").repartition(7)
    got = {r.k: r.rank for r in global_rank(df, [F.desc_nulls_last("s"), F.asc("k")]).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(want)}


def test_prefix_sums(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k long, v long").repartition(5)
    got = {r.k: r.v_before for r in prefix_sums(df, [F.asc("k")], ["v"]).collect()}
    assert all(got[k] == sum(i % 3 for i in range(k)) for k in range(100))


def test_decayed_state_worked_case_and_loop(spark):
    random.seed(5)
    rows = [(1, 0, 1, 1.0), (2, 0, 2, 2.0), (3, 0, 3, 3.0)]
    rows += [(10 + i, 1, i, random.uniform(0, 100) if i % 7 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "txn_id long, card_id long, t long, a double")
    got = {r.txn_id: r.state for r in decayed_state(df, "card_id", ["t", "txn_id"], F.col("a")).collect()}
    assert [got[1], got[2], got[3]] == [1.0, 2.5, 4.25]
    h = 0.0
    for tid, _, _, a in rows[3:]:
        h = 0.5 * h + (a or 0.0)
        assert abs(got[tid] - h) <= 1e-9 * max(1.0, abs(h))


def test_anomaly_score_normalisation(spark):
    df = spark.createDataFrame([("a", -0.4), ("b", -0.5), ("c", -0.8)], "product_id string, raw_score double")
    got = {r.product_id: r.temporal_score for r in an.normalise_scores(df, -0.45).collect()}
    assert got == {"a": 0.0, "b": 0.25, "c": 1.0}
    assert str(got["a"]) == "0.0"


def test_isolation_forest_ranks_planted_outlier(spark):
    random.seed(7)
    feats = [f"f{i}" for i in range(4)]
    rows = [(f"p{i}", *[random.gauss(0, 1) for _ in feats]) for i in range(300)]
    rows.append(("outlier", 9.0, -9.0, 9.0, -9.0))
    df = spark.createDataFrame(rows, "product_id string, " + ", ".join(f"{f} double" for f in feats))
    nodes, trees, psi = an.fit_isolation_forest(df, "product_id", feats, seed=42)
    scores = an.score_isolation_forest(df, nodes, "product_id", feats, psi)
    worst = scores.orderBy("raw_score").first()
    assert worst.product_id == "outlier" and trees == 200


def test_slow_decay_reaches_back_over_many_partitions(spark):
    """One key over all partitions, whose state hardly fades, and one key beside it."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame([(i, "hot" if i else "a", 1.0) for i in range(4000)], "t long, card string, a double")
        got = {r.t: r.state for r in decayed_state(df.repartition(5), "card", ["t"], F.col("a"), decay=0.9999, readout=2.0).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    h = 0.0
    assert got[0] == 2.0
    for t in range(1, 4000):
        h = 0.9999 * h + 1.0
        assert abs(got[t] - 2 * h) < 1e-9 * h


def test_decayed_state_with_tiny_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        random.seed(9)
        rows = [(i, i % 3, i, random.uniform(0, 10)) for i in range(200)]
        df = spark.createDataFrame(rows, "txn_id long, card_id long, t long, a double")
        got = {r.txn_id: r.state for r in decayed_state(df, "card_id", ["t", "txn_id"], F.col("a")).collect()}
        for card in range(3):
            h = 0.0
            for tid, c, _, a in rows:
                if c == card:
                    h = 0.5 * h + a
                    assert abs(got[tid] - h) <= 1e-9 * max(1.0, h)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sorted_csv_export_keeps_order_across_parts(spark, tmp_path):
    import csv
    import glob

    from shillscope.sources.tables import export_csv

    random.seed(3)
    rows = [(i, random.randint(0, 40), f"name, {i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k long, s int, label string").repartition(5)
    # Keep the small sort in several partitions so the export writes several parts.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = export_csv(df.orderBy(F.desc("s"), F.asc("k")), str(tmp_path / "report"))
    finally:
        spark.conf.set(key, before)
    parts = sorted(glob.glob(f"{out}/part-*.csv"))
    assert len(parts) > 1
    got = []
    for part in parts:
        with open(part, newline="", encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["k", "s", "label"]
            got.extend((int(k), int(s), label) for k, s, label in reader)
    assert got == sorted(rows, key=lambda r: (-r[1], r[0]))
