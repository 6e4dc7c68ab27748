"""Ranked word search: the best documents for every item, found with trees over both sides.

A term weighs floor(1000 * ln((2N + 2) / (2df + 1))), for N documents with terms and df that
hold it. In a document it counts 10^9 tf div (1000 tf + 12 m), where m grows with the length
of the document. An item's score for a document sums weight times count over its terms.

Both sides form trees whose nodes hold, for each term, the largest value below them. The
product of an item node and a document node is then an upper bound of every score below the
pair, and the pair is dropped when that is less than the weakest k-th best score among the
node's items. Nodes that stay are replaced by their children, down to single items and
documents, whose product is the score itself. Documents are read as they come, LEAVES at a
time, so a task holds one such group, one block of items and their best documents so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shillscope.llm.batches import map_texts
from shillscope.sources.tables import new_workspace, stage_table

#: Children of a document node, and documents under the top one.
SPREAD, LEAVES = 16, 256
#: Children of an item node.
ITEM_SPREAD = 8
#: Items, and different terms of items, that one pass over the documents looks for, about.
BLOCK_ITEMS, BLOCK_TERMS = 512, 32768
#: Terms whose document counts a task gathers before it passes them on.
COUNTED = 200_000
#: No term counts more than this in a document.
LARGEST = 1_000_000
#: Bytes that end a term become spaces, and A-Z lower case.
TERM_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and anything beyond ASCII; none for null."""
    return (text or b"").translate(TERM_BYTES).split()


def document_counts(docs: DataFrame) -> DataFrame:
    """term and df; the row without a term has the number of documents with terms, and ``length``: all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, length = Counter(), 0

        def gathered() -> pa.RecordBatch:
            sizes = [length if t is None else 0 for t in seen]
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64()), pa.array(sizes, pa.int64())], ["term", "df", "length"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                if found:
                    length += len(found)
                    seen.update(set(found))
                    seen[None] += 1
                if len(seen) > COUNTED:
                    yield gathered()
                    seen, length = Counter(), 0
        yield gathered()

    parts = map_texts(docs.select(F.col("text").cast("binary").alias("text")), run, "term binary, df long, length long")
    return parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("length").alias("length"))


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, term and its count in the item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                found = Counter(terms_of(text))
                ids = batch.column("item_id").take(pa.array([i] * len(found), pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["item_id", "term", "n"])

    given = items.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    kind = given.schema["item_id"].dataType.simpleString()
    return map_texts(given, run, f"item_id {kind}, term binary, n long").groupBy("item_id", "term").agg(F.sum("n").alias("n"))


def largest(values: np.ndarray, spread: int) -> np.ndarray:
    """For every ``spread`` consecutive rows, the largest value of each column."""
    return np.maximum.reduceat(values, range(0, len(values), spread), axis=0)


class Search:
    """The best k documents for a block of items, over the groups of documents seen so far."""

    def __init__(self, weights: list[dict[bytes, int]], k: int):
        self.k, self.terms = k, {t: i for i, t in enumerate(sorted({t for w in weights for t in w}))}
        exact = max(sum(w.values()) for w in weights) * LARGEST < 2**53
        self.kind = np.float64 if exact else np.int64
        #: Items with the same heaviest terms stand together.
        self.order = sorted(range(len(weights)), key=lambda i: sorted(weights[i].items(), key=lambda x: (-x[1], x[0]))[:3])
        self.levels = [np.zeros((len(weights), len(self.terms)), self.kind)]
        for row, i in zip(self.levels[0], self.order):
            row[[self.terms[t] for t in weights[i]]] = list(weights[i].values())
        while len(self.levels) < 3:
            self.levels.append(largest(self.levels[-1], ITEM_SPREAD))
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in weights]
        self.weakest = np.ones(len(weights), np.int64)

    def add(self, ids: np.ndarray, rows: list[int], places: list[int], impact: np.ndarray) -> None:
        """Look at a group of documents: ``impact`` of the term at ``places`` for the document at ``rows``."""
        if not len(rows):
            return
        present, columns = np.unique(places, return_inverse=True)
        docs = [np.zeros((len(ids), len(present)), self.kind)]
        docs[0][rows, columns] = impact
        weakest = [self.weakest]
        for _ in self.levels[1:]:
            docs.append(largest(docs[-1], SPREAD))
            weakest.append(np.minimum.reduceat(weakest[-1], range(0, len(weakest[-1]), ITEM_SPREAD)))
        live = np.ones((len(self.levels[-1]), len(docs[-1])), bool)
        for level in range(len(docs) - 1, -1, -1):
            a, b = np.flatnonzero(live.any(axis=1)), np.flatnonzero(live.any(axis=0))
            if not len(a):
                return
            scores = self.levels[level][np.ix_(a, present)] @ docs[level][b].T
            kept = live[np.ix_(a, b)] & (scores >= weakest[level][a][:, None])
            if level:
                live = np.zeros(live.shape, bool)
                live[np.ix_(a, b)] = kept
                live = np.repeat(np.repeat(live, ITEM_SPREAD, axis=0), SPREAD, axis=1)[: len(self.levels[level - 1]), : len(docs[level - 1])]
        for item, found, row in zip(a, kept, scores):
            if found.any():
                self.keep(item, ids[b[found]], row[found].astype(np.int64))

    def keep(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.best[item][0], ids), np.append(self.best[item][1], scores)
        top = np.lexsort((ids, -scores))[: self.k]
        self.best[item] = ids[top], scores[top]
        if len(top) == self.k:
            self.weakest[item] = scores[top[-1]]


def search_block(docs: DataFrame, weights: list[dict[bytes, int]], documents: int, length: int, k: int) -> DataFrame:
    """Each task's best k documents for each item: item (its place in ``weights``), doc_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(weights, k)
        known = search.terms.keys()
        for batch in batches:
            ids, texts = batch.column("doc_id").to_numpy(), batch.column("text").to_pylist()
            for start in range(0, len(ids), LEAVES):
                rows, places, tf, m = [], [], [], []
                for row, text in enumerate(texts[start : start + LEAVES]):
                    found = terms_of(text)
                    counts = Counter(found)
                    shared = counts.keys() & known
                    rows += [row] * len(shared)
                    places += [search.terms[t] for t in shared]
                    tf += [counts[t] for t in shared]
                    m += [75 + 25 * len(found) * documents // length] * len(shared) if shared else []
                tf, m = np.array(tf, np.int64), np.array(m, np.int64)
                search.add(ids[start : start + LEAVES], rows, places, 10**9 * tf // (1000 * tf + 12 * m))
        for item, (found, scores) in zip(search.order, search.best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.int32()), pa.array(found), pa.array(scores)], ["item", "doc_id", "score"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_texts(given, run, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents for every item: item_id, rank, doc_id, score; ties to the smaller doc_id.

    Null and empty texts have no terms: such documents are never found, and such items find
    nothing. Equal items count once, and different texts with one item_id are one item.
    Repeated documents are ranked one by one. Items are looked up in blocks of bounded size,
    each with its own pass over the documents.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "ranking")
    counts = stage_table(document_counts(docs), f"{folder}/counts")
    total = counts.filter("term IS NULL").first()
    kind = items.select("item_id").schema[0].dataType.simpleString()
    empty = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    if total is None:
        return empty
    weight = F.floor(F.log(F.lit(2.0 * total["df"] + 2) / (2 * F.col("df") + 1)) * 1000)
    asked = item_terms(items).join(counts, "term").select("item_id", "term", (F.col("n") * weight).alias("weight"))
    asked = stage_table(asked, f"{folder}/item_terms")
    size = asked.agg(F.count(F.lit(1)).alias("terms"), F.count_distinct(F.struct("item_id")).alias("items")).first()
    blocks = max(-(-size["terms"] // BLOCK_TERMS), -(-size["items"] // BLOCK_ITEMS))
    found = empty.drop("rank")
    for block in range(blocks):
        wanted: dict = {}
        for row in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            wanted.setdefault(row["item_id"], {})[bytes(row["term"])] = row["weight"]
        if wanted:
            names = spark.createDataFrame(list(enumerate(wanted)), f"item int, item_id {kind}")
            part = search_block(docs, list(wanted.values()), total["df"], total["length"], k)
            found = found.unionByName(part.join(F.broadcast(names), "item").drop("item"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
