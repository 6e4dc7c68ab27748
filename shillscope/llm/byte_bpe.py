"""Byte-level BPE encoding as a reduction over a balanced tree, and its decoding.

Encodings form a monoid: the encoding of a joined string follows from those of its
halves. A piece is cut in halves down to short leaves; two neighbours are joined by
re-encoding a window around the cut, grown until its outermost tokens come out as they
went in. Every adjacent pair of tokens is then one that the merges leave alone, which
makes the whole sequence the encoding of the joined bytes.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 24
LONG_BYTES = 200
#: Pieces remembered per Python worker; beyond it, rarer pieces are encoded each time.
REMEMBERED = 400_000
NO_PAIR = 1 << 60


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


class ByteBpe:
    """Encoder and decoder for one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def leaf(self, data: bytes) -> list[bytes]:
        """Merge the adjacent pair of lowest rank, leftmost first, until none is left."""
        if len(data) > LONG_BYTES:
            return self.long_leaf(data)
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], NO_PAIR) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) != NO_PAIR:
            at = pairs.index(best)
            merged = parts[at] = parts[at] + parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + merged, NO_PAIR)
            if at < len(pairs):
                pairs[at] = rank(merged + parts[at + 1], NO_PAIR)
        return parts

    def long_leaf(self, data: bytes) -> list[bytes]:
        """The same merges from a heap, for windows that had to grow far."""
        rank, end = self.ranks.get, len(data)
        stop = list(range(1, end + 1))  # where the part that starts here ends; 0 once merged away
        before = list(range(-1, end))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, to = heappop(heap)
            j = stop[i]
            if not j or j == end or stop[j] != to:
                continue  # one of the two parts has changed since
            stop[i], stop[j], before[to] = to, 0, i
            if to < end and (r := rank(data[i : stop[to]])) is not None:
                heappush(heap, (r, i, stop[to]))
            if i and (r := rank(data[before[i] : to])) is not None:
                heappush(heap, (r, before[i], to))
        return [data[i:to] for i, to in enumerate(stop) if to]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbours joined, re-encoding only around the cut."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = left[len(left) - i :] + right[:j]
            made = self.leaf(b"".join(window))
            left_holds = i == len(left) or made[0] == window[0]
            right_holds = j == len(right) or made[-1] == window[-1]
            if left_holds and right_holds:
                return left[: len(left) - i] + made + right[j:]
            i, j = i if left_holds else 2 * i + 1, j if right_holds else 2 * j + 1

    def tree(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = (whole,) if whole is not None else tuple(map(self.ranks.__getitem__, self.tree(data)))
        if len(self.known) < REMEMBERED:
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text. Tokens never cross pieces, so pieces join by appending."""
        known, piece = self.known.get, self.piece
        return list(chain.from_iterable([known(p) or piece(p) for p in self.split(text)]))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(ranks_path: str) -> ByteBpe:
    """The codec of a rank file, kept by each Python worker from task to task."""
    return ByteBpe(load_ranks(ranks_path))


def encode_column(documents: DataFrame, ranks_path: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """documents with ``to``: the token ids of each text.

    A null or empty text has no tokens. A column already named ``to`` is replaced.
    ``ranks_path`` is a rank file that every executor can open.
    """

    def start():
        encode = codec(ranks_path).encode
        return lambda texts: [[np.array(encode(t), dtype=np.int32) if t else [] for t in texts]]

    return add_columns(documents, text, T.StructType([T.StructField(to, T.ArrayType(T.IntegerType()))]), start)


def decode_column(encoded: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """encoded with ``to``: the bytes that each row's token ids stand for; null ids give no bytes."""

    def start():
        decode = codec(ranks_path).decode
        return lambda rows: [[b"" if r is None else decode(r.tolist()) for r in rows]]

    return add_columns(encoded, ids, T.StructType([T.StructField(to, T.BinaryType())]), start)


def round_trip_report(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the decoded bytes."""
    encoded = encode_column(documents.select("doc_id", "text"), ranks_path).select("doc_id", "token_ids")
    return decode_column(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
