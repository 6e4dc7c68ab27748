"""Ranked word search against a plain scoring loop, over texts made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shillscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        ranked = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                ranked.append((-score, doc))
        out += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(ranked)[:k])]
    return sorted(out)


def ranking(spark, docs, items, k):
    left = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item_id int").repartition(3)
    right = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    return sorted(tuple(r) for r in lexical_search.rank_documents(left, right, k).collect())


@pytest.fixture(scope="module")
def tables():
    """Common and rare words, repeated documents and items, odd characters, nulls and a long text."""
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.5)) % 400}" for _ in range(4000)] + ["É", "é", "x-y", "A_b", "0\x00", " ", " z"]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    docs = [(i, text(r.randint(1, 60)).upper() if i % 2 else text(r.randint(1, 200))) for i in range(700)]
    docs += [(700 + i, docs[3][1]) for i in range(30)] + [(800, None), (801, ""), (802, "--"), (803, text(30000))]
    items = [(i, text(r.randint(1, 40))) for i in range(45)] + [(100, docs[3][1]), (101, None), (102, ""), (103, "unseen"), (104, "w1 w1 W1")]
    return docs, items


@pytest.mark.parametrize("block, leaves", [(512, 256), (7, 40)])
def test_ranking_equals_a_plain_loop(spark, monkeypatch, tables, block, leaves):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical_search, "LEAVES", leaves)
    monkeypatch.setattr(lexical_search, "COUNTED", 300)
    docs, items = tables
    assert ranking(spark, docs, items + items[:2], 6) == plain_ranking(docs, items, 6)


def test_empty_tables(spark):
    assert ranking(spark, [], [(1, "a")], 5) == []
    assert ranking(spark, [(1, None)], [(1, "a")], 5) == []
    assert ranking(spark, [(1, "a")], [], 5) == []


def test_an_item_without_an_id_is_ranked_too(spark):
    docs = [(1, "a"), (2, "b b")]
    found = ranking(spark, docs, [(None, "A")], 5)
    assert [r[1:] for r in found] == [r[1:] for r in plain_ranking(docs, [(1, "a")], 5)]


def test_long_items_are_scored_in_whole_numbers(spark):
    docs, items = [(1, "a b"), (2, "a"), (3, "c")], [(1, "a " * 200_000 + "b")]
    assert ranking(spark, docs, items, 5) == plain_ranking(docs, items, 5)


def test_bounds_rule_out_batches():
    search = lexical_search.Search([{b"a": 5}, {b"b": 5}], 1)
    seen = []
    search.keep = lambda item, ids, scores: seen.append((item, ids.tolist(), scores.tolist()))
    search.weakest[:] = [60, 60]
    search.add(np.arange(2), [0, 1], [0, 1], np.array([10, 20]))
    assert seen == [(1, [1], [100])]
