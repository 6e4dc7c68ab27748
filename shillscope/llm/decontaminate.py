"""Benchmark decontamination by winnowing, in DataFrame functions only.

Every window of WINDOW words keeps the smallest hash among its k-grams. Two texts that
share a window share that hash, so joining the kept hashes of documents and benchmark
items finds every shared window; each hit is then extended to the whole window and
compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
GRAM = 5
#: The low bits of a fingerprint hold its word position: more than a text can have.
POSITION_BITS = 30
#: Benchmark windows up to which their table is broadcast; each takes under 300 bytes of words.
BROADCAST_WINDOWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and all non-ASCII characters, A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def fingerprints(words: Column, window: int) -> Column:
    """The smallest k-gram hash of every window of ``window`` words, each position once.

    Hash and position share one long, never negative, so that the smallest value also names its place,
    the leftmost on ties. Texts shorter than the window have none.
    """
    gram = min(GRAM, window)
    grams = F.size(words) - gram + 1
    hashed = F.transform(
        F.sequence(F.lit(0), grams - 1),
        lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.lit(window), *(F.get(words, i + j) for j in range(gram))), POSITION_BITS + 1), POSITION_BITS)
        + i.cast("long"),
    )
    inside = window - gram + 1
    smallest = lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - inside),
        lambda i: F.least(*(F.get(h, i + j) for j in range(inside))) if inside > 1 else F.get(h, i),
    )
    kept = F.get(F.transform(F.array(hashed), lambda h: F.array_distinct(smallest(h))), F.lit(0))
    return F.when(F.size(words) >= window, kept).otherwise(F.array().cast("array<long>"))


def gram_hash(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, POSITION_BITS)


def gram_place(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND((1 << POSITION_BITS) - 1).cast("int")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of the items: item_id, its words, length, hash and the hash's offset.

    An item with fewer words than ``window`` is one shorter window; one without words has none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    starts = items.select("item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    cut = starts.select("item_id", "length", F.slice("words", F.col("start") + 1, F.col("length")).alias("passage")).distinct()
    mark = F.coalesce(*(F.when(F.col("length") == n, F.get(fingerprints(F.col("passage"), n), F.lit(0))) for n in range(1, window + 1)))
    return cut.withColumn("mark", mark).select("item_id", "length", "passage", gram_hash("mark").alias("hash"), gram_place(F.col("mark")).alias("offset"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids (as strings, sorted) and contaminated.

    A word is hit if it lies in any passage of ``window`` words that an item also has; an
    item of fewer words counts as one such passage. Null and empty texts have no words
    and are never contaminated; repeated rows of a doc_id count as one document; null
    item ids are ignored. Other columns are left out.
    """
    passages = benchmark_windows(benchmark.filter("item_id is not null"), window)
    sizes = {r["length"]: r["count"] for r in passages.groupBy("length").count().collect()}
    texts = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    # One entry below zero carries each text's word count past the join.
    count = F.array((-1 - F.size("words")).cast("long"))
    marks = F.concat(count, *(fingerprints(F.col("words"), n) for n in sorted(sizes)))
    counted = F.when(F.col("mark") < 0, -1 - F.col("mark"))
    hashed = F.when(F.col("mark") >= 0, gram_hash("mark"))
    at = gram_place(F.col("mark")) - F.col("offset")
    same = (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, F.col("length")) == F.col("passage"))
    # The outer form keeps the planner from testing the array beforehand, which would compute it twice.
    if sum(sizes.values()) <= BROADCAST_WINDOWS:
        marked = texts.select("doc_id", "words", marks.alias("marks")).select("doc_id", "words", F.explode_outer("marks").alias("mark"))
        rows = marked.withColumn("hash", hashed).join(F.broadcast(passages), "hash", "left").filter((F.col("mark") < 0) | same)
    else:
        marked = texts.select("doc_id", marks.alias("marks")).select("doc_id", F.explode_outer("marks").alias("mark"))
        hits = marked.withColumn("hash", hashed).join(passages, "hash").join(texts, "doc_id").filter(same)
        rows = marked.filter("mark < 0").unionByName(hits, allowMissingColumns=True)
    hit = F.when(F.col("mark") >= 0, F.struct(at.alias("start"), "length"))
    found = rows.select("doc_id", counted.alias("n_words"), F.col("item_id").cast("string").alias("item_id"), hit.alias("span"))
    found = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.collect_set("span").alias("spans")
    )
    inside = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    n_hit = F.size(F.array_distinct(inside)).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", (F.size("spans") > 0).alias("contaminated"))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, the items they come from, and a digest of those."""
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
