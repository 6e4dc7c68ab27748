"""Text terms, TF-IDF, scoring and evaluation against brute-force Python."""

import math
import random
from collections import Counter

import pytest
from shillscope.operators import text_model as tm


def py_terms(text):
    toks = text.split()
    return toks + [a + " " + b for a, b in zip(toks, toks[1:])]


def test_term_frequencies_match_counter(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(40)]
    texts = ["", "a", "a a", "good good phone"] + [" ".join(random.choice(words) for _ in range(n)) for n in (7, 300, 2500)]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, text_clean string")
    got = {}
    for r in tm.term_occurrences(df, ["k"]).collect():
        got.setdefault(r.k, {})[r.term] = r.tf
    for k, t in enumerate(texts):
        assert got.get(k, {}) == dict(Counter(py_terms(t)))


def test_vocabulary_and_tfidf_worked_case(spark):
    df = spark.createDataFrame([("r1", "good good phone"), ("r2", "good phone"), ("r3", "bad phone")], "review_id string, text_clean string")
    vocab = tm.ngram_vocabulary(df)
    assert sorted(r.term for r in vocab.collect()) == ["good", "good phone", "phone"]
    weights = {r.term: round(r.weight, 4) for r in tm.tfidf_weights(df, vocab).filter("review_id = 'r1'").collect()}
    assert weights == {"good": 0.8008, "good phone": 0.4730, "phone": 0.3673}


def test_scores_match_brute_force(spark):
    model = spark.createDataFrame(
        [("good", 2, 1.5, 0.7, -0.2), ("phone", 3, 1.1, -0.4, -0.2), ("good phone", 2, 1.9, 1.3, -0.2)],
        "term string, doc_freq long, idf double, coef double, intercept double",
    )
    texts = [("r1", "p", "good good phone"), ("r2", "p", "nothing known"), ("r3", "q", "phone good phone")]
    df = spark.createDataFrame(texts, "review_id string, product_id string, text_clean string")
    got = {r.review_id: r.fake_prob for r in tm.score_texts(df, model).collect()}
    m = {r.term: (r.idf, r.coef) for r in model.collect()}
    for rid, _, text in texts:
        raw = {t: (1 + math.log(c)) * m[t][0] for t, c in Counter(py_terms(text)).items() if t in m}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        z = -0.2 + (sum(v * m[t][1] for t, v in raw.items()) / norm if norm else 0.0)
        assert abs(got[rid] - round(1 / (1 + math.exp(-z)), 4)) < 1e-12


def test_texts_are_scored_without_a_shuffle(spark):
    """Pairs of words never reach into the next text, and empty texts get the intercept."""
    model = spark.createDataFrame(
        [("good phone", 5, 2.0, 1.5, 0.5), ("phone", 9, 1.0, -1.0, 0.5)], "term string, doc_freq long, idf double, coef double, intercept double"
    )
    texts = [(1, "good"), (2, "phone"), (3, ""), (4, None), (5, "good phone good phone")]
    scored = tm.add_text_logits(spark.createDataFrame(texts, "id int, text_clean string").coalesce(1), model)
    got = {r.id: r.z for r in scored.collect()}
    pair, single = (1 + math.log(2)) * 2.0, 1 + math.log(2)
    both = 0.5 + (pair * 1.5 - single) / math.hypot(pair, single)
    assert got == pytest.approx({1: 0.5, 2: -0.5, 3: 0.5, 4: 0.5, 5: both})
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
