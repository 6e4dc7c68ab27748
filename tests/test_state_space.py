"""State-space inference equals a plain loop over the stored network."""

import itertools
import math

import numpy as np
import pytest

from shillscope.operators.state_space import load_weights
from shillscope.plans import fraud


def plain_network(spark, folder):
    """Step outputs and head of the stored network, one transaction at a time."""
    stored = spark.read.parquet(f"{folder}/sequence_model.parquet").toPandas()
    w = {n: t.pivot(index="row", columns="col", values="value").to_numpy() for n, t in stored.groupby("layer")}
    layer = lambda n, v: w[f"{n}.weight"] @ v + (w[f"{n}.bias"][:, 0] if f"{n}.bias" in w else 0)
    norm = lambda n, v: (v - v.mean()) / np.sqrt(v.var() + 1e-5) * w[f"{n}.weight"][:, 0] + w[f"{n}.bias"][:, 0]
    gelu = lambda v: np.array([0.5 * a * (1 + math.erf(a / math.sqrt(2))) for a in v])

    def step(f, state):
        x = gelu(norm("embed_norm", layer("embed", np.array(f))))
        u, gate = np.split(layer("in", x), 2)
        delta = np.log1p(np.exp(layer("delta", x)))
        state = np.exp(delta[:, None] * w["a.weight"]).mean(axis=0) * state + layer("b", x) * u.mean()
        x = norm("scan_norm", x + layer("out", layer("c", x) @ state * gate / (1 + np.exp(-gate))))
        return x + layer("mlp2", gelu(layer("mlp1", norm("mlp_norm", x)))), state

    def head(mean):
        return 1 / (1 + math.exp(-layer("head2", gelu(layer("head1", norm("head_norm", mean))))[0]))

    return step, head


def inputs_by_card(spark, folder):
    rows = fraud._network_inputs(spark, folder).orderBy("card_id", "Time", "txn_id").collect()
    return {card: [r["x"] for r in run] for card, run in itertools.groupby(rows, lambda r: r["card_id"])}


@pytest.mark.parametrize("partitions", [1, 60])
def test_cards_are_scored_over_their_whole_history(spark, sf001, partitions):
    """With 60 partitions the active cards are spread over several tasks."""
    step, head = plain_network(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["card_id"]: (r["steps"], r["fraud_proba"]) for r in fraud.state_space_card_sequences(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    cards = inputs_by_card(spark, sf001)
    assert {c: n for c, (n, _) in got.items()} == {c: len(x) for c, x in cards.items()}
    longest = sorted(cards, key=lambda c: -len(cards[c]))
    for card in longest[:4] + longest[-4:]:
        state, total = np.zeros(16), 0
        for f in cards[card]:
            out, state = step(f, state)
            total = total + out
        assert abs(got[card][1] - head(total / len(cards[card]))) < 1e-6


def test_a_missing_network_is_a_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no stored network"):
        fraud.stored_network(spark, str(tmp_path))
    part = spark.createDataFrame([("embed.weight", 0, 0, 1.0)], "layer string, row int, col int, value double")
    with pytest.raises(ValueError, match="embed.bias"):
        load_weights(part)


def test_transactions_are_scored_on_their_own(spark, sf001):
    step, head = plain_network(spark, sf001)
    got = {r["txn_id"]: r["fraud_proba"] for r in fraud.score_state_space(spark, sf001).collect()}
    rows = fraud._network_inputs(spark, sf001)
    assert len(got) == rows.count()
    for row in rows.orderBy("txn_id").limit(20).collect():
        assert abs(got[row["txn_id"]] - head(step(row["x"], np.zeros(16))[0])) < 1e-6
