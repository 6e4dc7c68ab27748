"""Near-duplicate documents by bottom-k sketches, verified on full shingle sets.

One hash function numbers all word shingles, and each distinct set keeps its smallest
values, its sketch. Inverted lists of the kept values pair each set with the first set of
every list it is in; the smallest values of both sketches together estimate how alike the
two are, and pairs that may be alike enough are compared on their full sets.

Sets whose sketch shares too little with others have no near copy and drop out. For those
still apart after the sketches, the shingles themselves are matched, rarest first: two sets
as alike as asked must share one of their few rarest shingles. So no link depends on which
set was first in a list, and even a large family of loose variants brings few comparisons.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns
from shillscope.sources.tables import checkpoint_root

SHINGLE = 5
SKETCH = 24
#: Chance that two sets just as alike as asked share too little of their sketches.
MISSED = 2e-7
#: Ids up to which the documents still in play are picked by a broadcast.
BROADCAST_IDS = 2_000_000

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def least_shared(alike: int) -> int:
    """How many of SKETCH values two sets that are ``alike`` percent alike share, but for a chance of MISSED."""
    p, below = alike / 100, 0.0
    for shared in range(SKETCH):
        below += math.comb(SKETCH, shared) * p**shared * (1 - p) ** (SKETCH - shared)
        if below > MISSED:
            return shared
    return SKETCH


class WordHash(dict):
    REMEMBERED = 250_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < self.REMEMBERED:
            self[word] = value
        return value


def shingle_set(text: str | None, hashes: WordHash) -> np.ndarray:
    """Sorted distinct 64-bit values of a text's five-word shingles, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    value = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        value = (value ^ codes[i : i + len(value)]) * MULTIPLIERS[i]
        value ^= value >> np.uint64(32)
    return np.unique(value.view(np.int64))


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id with n_shingles, set_key (equal for equal sets only) and the smallest values."""
    fields = [("n_shingles", T.LongType()), ("set_key", T.BinaryType()), ("sketch", T.ArrayType(T.LongType()))]

    def start():
        hashes = WordHash()

        def work(texts: list) -> list[list]:
            sets = [shingle_set(t, hashes) for t in texts]
            return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], [s[:SKETCH] for s in sets]]

        return work

    return add_columns(documents.select("doc_id", "text"), "text", T.StructType([T.StructField(*f) for f in fields]), start).drop("text")


def shingle_sets(documents: DataFrame) -> DataFrame:
    field = T.StructField("shingles", T.ArrayType(T.LongType()))

    def start():
        hashes = WordHash()
        return lambda texts: [[shingle_set(t, hashes) for t in texts]]

    return add_columns(documents.select("doc_id", "text"), "text", T.StructType([field]), start).drop("text")


def components(links: DataFrame) -> DataFrame:
    """doc_id and component (its smallest member) of every document in the links (a, b).

    Each round ties the neighbours of a document to the smallest among them, first the
    larger ones, then the smaller, until nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.unionByName(least.filter("low < a").select("a", F.col("low").alias("b"))).filter("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        down = edges.join(least, "a")
        edges = down.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
        edges = edges.filter("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))


def confirmed(pairs: DataFrame, sets: DataFrame, alike: int) -> DataFrame:
    """The pairs (a, b) whose full sets are ``alike`` percent alike or more."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").filter((100 + alike) * shared >= alike * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def sketch_pairs(sketches: DataFrame, alike: int) -> DataFrame:
    """Pairs (a, b) of sets that their sketches say may be ``alike`` percent alike; b is the smaller doc_id.

    sketches has doc_id and sketch. The SKETCH smallest values of a union are a random
    sample of it, so the share of them that both sets have estimates the pair's similarity;
    a pair just as alike as asked is passed over with a chance of MISSED.
    """
    kept = sketches.select("doc_id", F.explode("sketch").alias("value"))
    firsts = kept.groupBy("value").agg(F.min("doc_id").alias("b"), F.count("*").alias("uses")).filter("uses > 1")
    pairs = kept.join(firsts, "value").filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    left = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("of_a"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("of_b"))
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH)
    both = F.size(F.array_intersect("union", F.array_intersect("of_a", "of_b")))
    estimated = pairs.join(left, "a").join(right, "b").withColumn("union", union)
    return estimated.filter(both * SKETCH >= F.size("union") * least_shared(alike)).select("a", "b")


def link_sets(sets: DataFrame, sketches: DataFrame, alike: int) -> DataFrame:
    """Links (a, b) that tie together all sets that are ``alike`` percent alike; every set is distinct.

    Pairs come from the sketches first, then from the shingles of sets that are still apart.
    Shared shingles are ordered rarest first after those no other set has. Only the first
    n - n * alike / 100 + 1 places of a set can hold the first shingle it shares with a set so alike.
    """
    first = confirmed(sketch_pairs(sketches, alike), sets, alike).checkpoint()

    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    ordered = each.join(common, "shingle").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("shared"))
    alone = F.col("n") - F.size("shared")
    room = F.col("n") - F.ceil(F.col("n") * alike / 100) + 1 - alone
    early = ordered.filter(room > 0).select("doc_id", "n", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), room.cast("int"))))
    early = early.select("doc_id", "n", (F.col("alone") + F.col("pos")).alias("place"), F.col("col.shingle").alias("shingle")).checkpoint()

    # The set with the fewest words of its own is a list's likeliest original; pairs start from sets that aren't tied to it.
    tied = components(first)
    at = early.join(tied, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    top = at.groupBy("shingle").agg(F.min(F.struct("place", "doc_id", "component")).alias("hub")).select("shingle", F.col("hub.component").alias("main"))
    apart = at.join(top, "shingle").filter("component <> main")
    a, b = apart.alias("a"), at.alias("b")
    can_match = (100 + alike) * F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= alike * (F.col("a.n") + F.col("b.n"))
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & can_match)
    rest = rest.select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()
    return first.unionByName(confirmed(rest, sets, alike))


def find_near_duplicates(documents: DataFrame, alike: int) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it is linked with.

    Two documents are linked if their sets of five-word shingles are ``alike``
    percent alike or more. A text of fewer words is one shingle; null and empty texts have none and stay
    alone. Rows that repeat a doc_id get equal rows. Other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    sketched = sketch_documents(documents).checkpoint()
    classes = sketched.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    kept = classes.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    lists = kept.groupBy("value").agg(F.count("*").alias("uses")).filter("uses > 1")
    overlap = kept.join(lists, "value").groupBy("doc_id", "size").count()
    near = overlap.filter(F.col("count") * SKETCH >= F.col("size") * least_shared(alike)).select("doc_id").checkpoint()
    few = F.broadcast(near) if near.count() <= BROADCAST_IDS else near
    sets = shingle_sets(documents.select("doc_id", "text").join(few, "doc_id").dropDuplicates(["doc_id"])).checkpoint()
    grouped = components(link_sets(sets, classes.select("doc_id", "sketch").join(few, "doc_id"), alike)).withColumnsRenamed({"doc_id": "first_id"})
    members = sketched.select("doc_id", "n_shingles", "set_key").join(classes.select("set_key", F.col("doc_id").alias("first_id")), "set_key", "left")
    return members.join(grouped, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))


def near_duplicate_report(documents: DataFrame, alike: int = 85) -> DataFrame:
    """Per document: its set size, its group, and whether it is the one that stays."""
    return find_near_duplicates(documents, alike).withColumn("kept", F.col("doc_id") == F.col("component_id"))
