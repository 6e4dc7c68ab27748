"""Removal of passages that an earlier document already has, by super-k-mer partitioning.

A window is 50 consecutive words. Neighbouring windows mostly share the smallest hash
among their ten-word grams, their minimiser, so each run of such windows travels as one
packed string to the minimiser's bucket. There the windows are sorted, and each learns
the first document that has it. Only minimisers that several documents have can hold a
repeated window, so all other text stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns, slices
from shillscope.llm.near_duplicates import MULTIPLIERS, WordHash
from shillscope.sources.tables import checkpoint_root

WINDOW = 50
GRAM = 10
#: Packed strings per minimiser from which its windows travel one by one, each to a bucket of its own.
CROWDED = 1_000


def minimisers(words: list[bytes], hashes: WordHash) -> tuple[np.ndarray, np.ndarray]:
    """The minimiser hash of each window, and the word position of its gram."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = (grams ^ codes[i : i + len(grams)]) * MULTIPLIERS[i % len(MULTIPLIERS)]
        grams ^= grams >> np.uint64(32)
    grams = grams.view(np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)
    at = views.argmin(axis=1) + np.arange(len(views))
    return grams[at], at


def runs(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where runs of windows with one minimiser start, and the end of the last."""
    return np.flatnonzero(np.r_[True, at[1:] != at[:-1], True]) if len(at) else np.zeros(1, np.int64)


def list_minimisers(texts: DataFrame) -> DataFrame:
    """doc_id, version, bucket and strings: each minimiser of each text once, with its runs of windows."""
    fields = [T.StructField(n, T.ArrayType(T.LongType())) for n in ("buckets", "counts")]

    def start():
        hashes = WordHash()

        def work(texts: list) -> list[list]:
            found = [minimisers((t or "").encode().split(), hashes) for t in texts]
            counted = [np.unique(values[runs(values, at)[:-1]], return_counts=True) for values, at in found]
            return [[buckets for buckets, _ in counted], [counts for _, counts in counted]]

        return work

    listed = add_columns(texts, "text", T.StructType(fields), start)
    return listed.select("doc_id", "version", F.explode(F.arrays_zip("buckets", "counts")).alias("one")).select(
        "doc_id", "version", F.col("one.buckets").alias("bucket"), F.col("one.counts").alias("strings")
    )


PACKED = "bucket long, packed binary, doc_id long, version long, start int"


def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed strings of the windows whose minimiser is shared, for rows of doc_id, version, text, shared, crowded."""
    hashes = WordHash()
    for batch in batches:
        for part in slices(batch, "text"):
            rows: list[tuple[int, bytes, int, int, int]] = []
            for doc, version, text, shared, crowded in zip(*(part.column(n).to_pylist() for n in ("doc_id", "version", "text", "shared", "crowded"))):
                words, alone = text.encode().split(), set(crowded)
                values, at = minimisers(words, hashes)
                cuts = runs(values, at)
                wanted = np.isin(values[cuts[:-1]], shared)
                for first, last in zip(cuts[:-1][wanted].tolist(), cuts[1:][wanted].tolist()):
                    bucket = int(values[first])
                    if bucket not in alone:
                        rows.append((bucket, b" ".join(words[first : last + WINDOW - 1]), doc, version, first))
                        continue
                    for i in range(first, last):
                        packed = b" ".join(words[i : i + WINDOW])
                        rows.append((xxhash.xxh64_intdigest(packed) - (1 << 63), packed, doc, version, i))
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in PACKED.split(", ")])


OWNED = "bucket long, key long, owners array<long>"


def first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of bucket, key, packed, doc_id in bucket order: who has each window first.

    The windows of a bucket are sorted with their documents, so that equal windows stand
    together behind their first owner.
    """

    def rows() -> Iterator[tuple[int, int, bytes, int]]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("bucket", "key", "packed", "doc_id")))

    def made(out: list) -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 3
        types = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "key", "owners"])

    out: list[tuple[int, int, list[int]]] = []
    for bucket, strings in groupby(rows(), key=lambda r: r[0]):
        windows, owners = [], []
        for _, key, string, doc in strings:
            ends = np.flatnonzero(np.frombuffer(string + b" ", np.uint8) == 32).tolist()
            starts = [0] + [e + 1 for e in ends]
            count = len(ends) - WINDOW + 1
            windows += [(string[starts[i] : ends[i + WINDOW - 1]], doc, len(owners), i) for i in range(count)]
            owners.append((bucket, key, [doc] * count))
        windows.sort()
        seen, owner = None, 0
        for window, doc, which, i in windows:
            if window != seen:
                seen, owner = window, doc
            owners[which][2][i] = owner
        out += owners
        if len(out) >= 5_000:
            yield made(out)
            out = []
    yield made(out)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id, version and starts: the word positions of windows that a document with a smaller doc_id also has."""
    marks = list_minimisers(texts).checkpoint()
    uses = marks.groupBy("bucket").agg(F.count("*").alias("uses"), F.sum("strings").alias("strings")).filter("uses > 1").drop("uses")
    crowded = F.when(F.col("strings") > CROWDED, F.col("bucket"))
    shared = marks.drop("strings").join(uses, "bucket").groupBy("doc_id", "version").agg(F.collect_list("bucket").alias("shared"), F.collect_list(crowded).alias("crowded"))
    packed = texts.join(shared, ["doc_id", "version"]).mapInArrow(pack_windows, PACKED).withColumn("key", F.xxhash64("packed"))

    distinct = packed.groupBy("bucket", "key", "packed").agg(F.min("doc_id").alias("doc_id"))
    owners = distinct.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(first_owners, OWNED)
    place = F.transform("owners", lambda owner, i: F.when(owner < F.col("doc_id"), F.col("start") + i))
    found = packed.select("bucket", "key", "doc_id", "version", "start").join(owners, ["bucket", "key"])
    found = found.select("doc_id", "version", F.filter(place, lambda at: at.isNotNull()).alias("starts")).filter(F.size("starts") > 0)
    return found.groupBy("doc_id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text: each text without its repeated passages.

    A word goes if it lies in a window of 50 words that a document with a smaller doc_id
    also has; all windows are judged on the texts as given. Kept words are joined by one
    space. Null and empty texts have no words; texts under 50 words lose none; repeats
    within one text stay. Rows that repeat a doc_id are judged one by one and don't count
    as earlier than each other. Other columns and rows without a doc_id are left out.
    """
    checkpoint_root(documents.sparkSession)
    # All joins read the texts in this form by the same keys, so that one shuffle of them serves all.
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text").filter("doc_id is not null")
    joined = texts.join(repeated_windows(texts), ["doc_id", "version"], "left")
    schema = "doc_id long, n_words long, n_removed long, kept_text binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, n_removed, texts = [], [], []
                for text, starts in zip(part.column("text").to_pylist(), part.column("starts").to_pylist()):
                    words = (text or "").encode().split()
                    n_words.append(len(words))
                    if starts:
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, np.array(starts) + WINDOW, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    n_removed.append(n_words[-1] - len(words))
                    texts.append(b" ".join(words))
                columns = [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    return joined.mapInArrow(cut, schema)


def repeat_removal_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, the removed ones, and a digest of the rest."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
