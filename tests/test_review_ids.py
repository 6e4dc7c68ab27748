"""Review ids follow stored order whichever way the rows are numbered."""

import os

import pyarrow.parquet as pq
import pytest

from shillscope.operators import ordering
from shillscope.operators.cleaning import clean_reviews
from shillscope.plans.reviews import clean_feed
from shillscope.sources.tables import read_table


@pytest.mark.parametrize(("folder", "broadcast"), [("sf0.01", 100_000), ("odd", 100_000), ("odd", 0)])
def test_staged_numbering_matches_scan_numbering(spark, data_root, folder, broadcast, monkeypatch):
    monkeypatch.setattr(ordering, "BROADCAST_SEGMENTS", broadcast)
    data_dir = os.path.join(data_root, folder)
    staged = {r.review_id: (r.reviewer_id, r.review_text) for r in clean_feed(spark, data_dir).collect()}
    scanned = {
        r.review_id: (r.reviewer_id, r.review_text)
        for r in clean_reviews(read_table(spark, data_dir, "review_feed", with_position=True)).collect()
    }
    assert staged == scanned
    n = len(staged)
    assert sorted(staged) == [f"r{i:07d}" for i in range(n)]


def test_ids_follow_file_order(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = pq.read_table(os.path.join(data_dir, "review_feed.parquet"), columns=["reviewText"]).to_pylist()
    got = [r.review_text for r in clean_feed(spark, data_dir).orderBy("review_id").collect()]
    texts = [t["reviewText"] if t["reviewText"] is not None else "" for t in table]
    position = 0
    for text in got:
        while texts[position] != text:
            position += 1
        position += 1
    assert position <= len(texts)


def test_ids_go_on_from_file_to_file(spark, data_root, tmp_path, monkeypatch):
    """Many small files, several of them read by one task, and offsets joined by key."""
    rows = pq.read_table(os.path.join(data_root, "odd", "review_feed.parquet"))
    folder = tmp_path / "review_feed.parquet"
    folder.mkdir()
    for i in range(7):
        size = -(-len(rows) // 7)
        pq.write_table(rows.slice(i * size, size), folder / f"part-{i}.parquet")
    whole = clean_feed(spark, os.path.join(data_root, "odd"))
    for limit in (100_000, 0):
        monkeypatch.setattr(ordering, "BROADCAST_SEGMENTS", limit)
        parts = clean_feed(spark, str(tmp_path))
        assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()
