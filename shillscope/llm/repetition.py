"""Quality rules on repetition, from a suffix array over each text's words.

Many texts share one suffix array: prefix doubling ranks their suffixes, and neighbours
in it tell for each word how long a passage starting there occurs again in the same
text. Those passages are the maximal repeated substrings; the union of their spans and
the longest one decide whether a text repeats itself too much.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
SPACE = re.compile(b"[" + SPACES + b"]")

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def common_words(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, known: int) -> np.ndarray:
    """How many words the passages from a and from b on share: ``known`` at least, ``most`` at most."""
    common = np.full(len(a), known)
    going = np.arange(len(a))
    for _ in range(64):
        going = going[common[going] < most[going]]
        going = going[codes[a[going] + common[going]] == codes[b[going] + common[going]]]
        common[going] += 1
    # The few pairs that still agree are long: compare them in growing stretches.
    for i in going:
        at, size = common[i], 64
        while at < most[i]:
            size = min(2 * size, most[i] - at)
            differ = codes[a[i] + at : a[i] + at + size] != codes[b[i] + at : b[i] + at + size]
            if differ.any():
                at += differ.argmax()
                break
            at += size
        common[i] = at
    return common


def repeat_lengths(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur again elsewhere in its own text.

    ``codes`` are the word numbers of texts laid end to end, ``lengths`` their sizes.
    Repeats shorter than WINDOW words count as 0.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(n)

    def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of the keys, rank of each in that order (of its group's first), group sizes."""
        order = np.argsort(keys)
        sorted_keys = keys[order]
        first = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
        sizes = np.diff(np.r_[first, len(keys)])
        return order, np.repeat(first, sizes), np.repeat(sizes, sizes)

    order, place, sizes = ranked(text * (int(codes.max()) + 1) + codes)
    rank = np.empty(n, np.int64)
    rank[order] = place
    open_, step = order[sizes > 1], 1
    shared = 1 << (WINDOW.bit_length() - 1)
    passage = None
    while len(open_):
        follows = np.where(left[open_] > step, rank[np.minimum(open_ + step, n - 1)] + 1, 0)
        before = rank[open_]
        order, place, sizes = ranked(before * (n + 1) + follows)
        moved, old = open_[order], before[order]
        group = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        start = np.repeat(group, np.diff(np.r_[group, len(old)]))
        rank[moved] = old + place - start
        open_ = moved[sizes > 1]
        step *= 2
        if step == shared:
            passage = rank.copy()

    if passage is None:
        return np.zeros(n, np.int64)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    before = np.empty(n, np.int64)
    before[suffixes[1:]], before[suffixes[0]] = suffixes[:-1], suffixes[0]
    # Where a passage and its neighbour follow the same word, they share one word less than the
    # passages from that word on; only the others are compared.
    at = np.arange(n)
    first = np.r_[True, text[1:] != text[:-1]]
    follows = (text[before] == text) & (before != at) & ~first & ~first[before] & (codes[at - 1] == codes[before - 1])
    pairs = np.flatnonzero(~follows & (passage[before] == passage) & (before != at))
    other = before[pairs]
    common = np.zeros(n, np.int64)
    common[pairs] = common_words(codes, pairs, other, np.minimum(left[pairs], left[other]), shared)
    compared = np.maximum.accumulate(np.where(follows, 0, at))
    common = common[compared] - (at - compared)
    common[common < WINDOW] = 0
    longest = common.copy()
    longest[suffixes[:-1]] = np.maximum(longest[suffixes[:-1]], common[suffixes[1:]])
    return longest


def covered(lengths_at: np.ndarray) -> np.ndarray:
    """Which words lie in the span of any repeat, given the repeat length at each word."""
    n = len(lengths_at)
    at = np.flatnonzero(lengths_at)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + lengths_at[at], -1)
    return np.cumsum(change[:n]) > 0


def words_of(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text, about ``size`` bytes at a time."""
    start = 0
    while start < len(data):
        space = SPACE.search(data, start + size)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end


def text_stats(texts: list) -> list[list]:
    """The STATS of each text; a null text counts as empty."""
    data = [(t or "").encode() for t in texts]
    lengths = np.zeros(len(data), np.int64)
    numbers: dict[bytes, int] = {}

    def numbered() -> Iterator[int]:
        for i, d in enumerate(data):
            for words in words_of(d):
                lengths[i] += len(words)
                yield from [numbers.setdefault(w, len(numbers)) for w in words]

    codes = np.fromiter(numbered(), np.int64)
    longest = repeat_lengths(codes, lengths)
    ends = np.cumsum(lengths)
    inside = np.r_[0, np.cumsum(covered(longest))]
    peak = [int(longest[e - n : e].max()) if n else 0 for n, e in zip(lengths, ends)]
    lines = [[x for x in d.split(b"\n") if x.strip()] for d in data]
    return [
        lengths.tolist(),
        [len(t or "") - (len(d) - len(d.translate(None, SPACES))) for t, d in zip(texts, data)],
        [len(d) - len(d.translate(None, SYMBOLS)) for d in data],
        [len(x) - len(set(x)) for x in lines],
        (inside[ends] - inside[ends - lengths]).tolist(),
        peak,
    ]


def measure_repetition(documents: DataFrame, text: str = "text") -> DataFrame:
    """documents with the STATS of each text as long columns.

    Words are runs without ASCII white space. n_repeat_words counts the words inside any
    passage of WINDOW or more words that occurs twice in the text, longest_repeat the
    words of the longest one. Null and empty texts get zeros; columns with these names
    are replaced.
    """
    added = T.StructType([T.StructField(n, T.LongType()) for n in STATS])
    return add_columns(documents, text, added, lambda: text_stats)


def judge_repetition(measured: DataFrame, fewest_words: int = 20, most_repeated: int = 30, most_in_one: int = 25) -> DataFrame:
    """measured with base_failed and kept.

    base_failed: fewer than ``fewest_words`` words, or more than ``most_repeated`` percent
    of them inside repeats. kept: neither that, nor one repeat longer than ``most_in_one``
    percent of the text.
    """
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("longest_repeat") <= most_in_one * F.col("n_words"))
    )


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document: the repetition figures, whether the plain limits fail, and the verdict."""
    return judge_repetition(measure_repetition(documents.select("doc_id", "text"))).select(
        "doc_id", *STATS[:5], "base_failed", "kept", "longest_repeat"
    )
