"""Text probability from a small causal self-attention model, beside smoothed word counts.

The model reads subword ids in windows that overlap, so that each token is scored once
and with context. A subword id is predicted as four digits, the later ones given the
earlier, which keeps the output layers small for a vocabulary of fifty thousand.

Word counts, subword counts and the model's weights come from the whole training side of
the corpus. A quarter of the texts sets the model on its way, the others finish it: in each
round every task learns from all its texts, starting from the same weights, and the weighted
mean of the changes becomes the next weights; only counts and weights reach the driver. The
commonest words are scored where the text is; only rarer ones travel to meet their counts.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from copy import deepcopy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shillscope.llm.batches import map_texts, slices
from shillscope.llm.byte_bpe import PATTERN, load_ranks
from shillscope.sources.tables import checkpoint_root

#: Rounds of learning: quarters of the training texts, and the learning rate at its start and end.
ROUNDS = (((0,), 0.015, 0.0075), ((1, 2, 3), 0.01, 0.0002))
#: Windows a step, and steps that are worth a task of their own.
BATCH, STEPS = 128, 200
#: Windows worked on at once: few enough for their intermediate results to stay in a core's cache.
AT_ONCE = 32
#: Weight changes are summed as whole multiples of 1 / PARTS, so that their order doesn't matter.
PARTS = 1 << 24
#: Words whose counts every task holds; all others are joined.
COMMON = 300_000
#: Bytes of text whose words are looked up at once.
TOGETHER = 12 << 20
#: Words that a task holds to count them.
COUNTED = 2_000_000
WINDOW, FRESH, WIDTH = 32, 24, 16
#: A subword id is four digits to this base.
DIGITS, BASE = 4, 15
#: The tokenizer fills arrays directly only if it has a special token.
UNUSED = "<|unused|>"
START, END = BASE**DIGITS - 1, BASE**DIGITS - 2
#: Adds up what belongs to one digit.
DIGIT_SUMS = np.repeat(np.eye(DIGITS, dtype=np.float32), BASE, 0)


@lru_cache(maxsize=1)
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; its one special token is never allowed, so it is read as plain text."""
    ranks = load_ranks(ranks_path)
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={UNUSED: len(ranks)})


def subwords(text: str | None, ranks_path: str) -> np.ndarray:
    """A text's subword ids and its end, two bytes each."""
    ids = tokenizer(ranks_path).encode_to_numpy(text or "", disallowed_special=())
    return np.append(ids.astype(np.uint16), np.uint16(END))


@lru_cache(maxsize=1)
def token_bytes(ranks_path: str) -> np.ndarray:
    """How many bytes each subword id stands for."""
    ranks = load_ranks(ranks_path)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return sizes


def subwords_of(texts: pa.Array, ranks_path: str) -> pa.Array:
    """``subwords`` of many texts as binary values, each different word encoded once.

    No match of the split pattern reaches over a space that something other than white space
    follows, so texts are cut there. A text with other spaces is encoded in one piece.
    """
    texts = pc.fill_null(texts, "")
    pieces = pc.split_pattern(texts, " ")
    starts = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
    made = pieces.flatten().dictionary_encode()
    codes, words = made.indices.to_numpy().astype(np.int64), made.dictionary
    first = pc.utf8_slice_codeunits(words, 0, 1)
    spaced = pc.or_(pc.equal(first, ""), pc.utf8_is_space(first))
    loose = spaced.to_numpy(zero_copy_only=False)[codes]
    loose[starts] = False
    whole = np.logical_or.reduceat(loose, starts)
    heads = pc.if_else(pa.array(whole), texts, words.take(pa.array(codes[starts])))
    heads = [subwords(head, ranks_path)[:-1] for head in heads.to_pylist()]

    # All words in one call; where each begins follows from the bytes that its ids stand for.
    words = pc.if_else(spaced, ".", words)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
    ids = tokenizer(ranks_path).encode_to_numpy(" " + joined, disallowed_special=())
    ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
    ends = np.searchsorted(np.cumsum(token_bytes(ranks_path)[ids]), ends) + 1
    sizes = np.r_[np.diff(ends, prepend=0), [len(h) for h in heads], 1]
    table = np.concatenate([ids.astype(np.uint16), *heads, [np.uint16(END)]])

    # A text is its first piece, its other words and its end.
    codes[starts] = len(words) + np.arange(len(texts))
    kept = ~np.repeat(whole, np.diff(starts, append=len(codes)))
    kept[starts] = True
    last = np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))
    codes = np.insert(codes[kept], last, len(sizes) - 1)
    lengths = sizes[codes]
    stops = np.cumsum(lengths)
    at = np.repeat((np.cumsum(sizes) - sizes)[codes] - stops + lengths, lengths) + np.arange(stops[-1])
    offsets = np.r_[0, stops[last + np.arange(len(texts))]] * 2
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(table[at])])


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of WINDOW + 1 ids, which of their predictions count, and the text of each window.

    Each window adds FRESH new predictions; the ones before them are context. The first
    window of a text starts from a start mark, the last is padded.
    """
    lengths = np.array([len(t) for t in texts])
    count = 1 + np.maximum(0, -((WINDOW - lengths) // FRESH))
    room = WINDOW + 1 + (count - 1) * FRESH
    starts, text = np.cumsum(room) - room, np.repeat(np.arange(len(texts)), count)
    padded = np.full(room.sum(), START)
    padded[np.repeat(starts + 1 - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = np.concatenate(texts)
    first = FRESH * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    rows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)[starts[text] + first]
    place = np.arange(WINDOW)
    fresh = (place < (lengths[text] - first)[:, None]) & ((place >= WINDOW - FRESH) | (first == 0)[:, None])
    return rows, fresh, text


def digits_of(ids: np.ndarray) -> list[np.ndarray]:
    """The digits of each id, highest first."""
    return [ids // BASE ** (DIGITS - 1 - i) % BASE for i in range(DIGITS)]


@lru_cache(maxsize=1)
def digit_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each subword id, where its digits stand among all digits of all places, and ones there."""
    at = np.stack([i * BASE + digit for i, digit in enumerate(digits_of(np.arange(BASE**DIGITS)))], 1)
    ones = np.zeros((BASE**DIGITS, DIGITS * BASE), np.float32)
    np.put_along_axis(ones, at, 1, 1)
    return at, ones


class AttentionModel:
    """One causal attention head between digit embeddings and digit predictors.

    ``p`` holds the weights that are learned. The predictors start from the frequency of each
    digit after those before it, which is counted and stays as it is.
    """

    def __init__(self, seed: int = 5) -> None:
        r = np.random.default_rng(seed)
        normal = lambda *shape: r.normal(0, 0.1, shape).astype(np.float32)
        self.p = {"e": normal(DIGITS * BASE, WIDTH), "place": normal(WINDOW, WIDTH)}
        self.p |= {n: normal(WIDTH, WIDTH) * 2 for n in ("q", "k", "v", "o")} | {"u": normal(WIDTH, DIGITS * BASE)}
        self.starts = [np.zeros((BASE**i, BASE), np.float32) for i in range(DIGITS)]
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)
        self.held: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        """The weights travel without the tables and memory that each task makes for itself."""
        return {n: v for n, v in self.__dict__.items() if n in ("p", "starts", "mask")} | {"held": {}}

    def room(self, name: str, *shape: int) -> np.ndarray:
        """Memory for one intermediate result, used again by every batch."""
        if name not in self.held or len(self.held[name]) < shape[0]:
            self.held[name] = np.empty(shape, np.float32)
        return self.held[name][: shape[0]]

    def rows_of(self, table: np.ndarray, ids: np.ndarray, name: str) -> np.ndarray:
        return np.take(table, ids, axis=0, out=self.room(name, len(ids), table.shape[1]), mode="clip")

    @property
    def start_of(self) -> np.ndarray:
        """What the predictors of every subword id start from."""
        if "_start_of" not in self.__dict__:
            ids = np.arange(BASE**DIGITS)
            self._start_of = np.hstack([b[ids // BASE ** (DIGITS - i)] for i, b in enumerate(self.starts)])
        return self._start_of

    def tabulate(self) -> None:
        """Work out once what each id contributes as a given one and as the predicted one.

        A given id adds to embedding, query, key and value, the value as it leaves the head.
        """
        p, (at, ones) = self.p, digit_tables()
        mix = np.hstack([np.eye(WIDTH, dtype=np.float32), p["q"] * np.float32(WIDTH**-0.5), p["k"], p["v"] @ p["o"]])
        self.of_id, self.of_place = ones @ p["e"] @ mix, p["place"] @ mix
        self.of_target, self.start_total = ones @ p["u"].T, np.take_along_axis(self.start_of, at, 1).sum(1)

    def log10(self, rows: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """log10 probability of the predictions that count, window by window."""
        n, mask = len(rows), self.mask
        made = self.rows_of(self.of_id, rows[:, :-1].ravel(), "made").reshape(n, WINDOW, -1)
        made += self.of_place
        x, q, k, v = (made[..., i * WIDTH : (i + 1) * WIDTH] for i in range(4))
        if not fresh[:, :-FRESH].any():  # what is only context asks for nothing
            x, q, mask, fresh, rows = x[:, -FRESH:], q[:, -FRESH:], mask[-FRESH:], fresh[:, -FRESH:], rows[:, -FRESH - 1 :]
        asked = len(mask)
        a = np.matmul(q, k.transpose(0, 2, 1), out=self.room(f"a{asked}", n, asked, WINDOW))
        a += mask
        np.exp(a, out=a)
        z = np.matmul(a, v, out=self.room(f"z{asked}", n, asked, WIDTH))
        z /= a @ np.ones((WINDOW, 1), np.float32)
        places = np.flatnonzero(fresh)
        z += x
        h = self.rows_of(z.reshape(-1, WIDTH), places, "h")
        target = rows[:, 1:].ravel()[places]
        total = np.einsum("ij,ij->i", h, self.rows_of(self.of_target, target, "t")) + self.start_total[target]
        values = np.matmul(h, self.p["u"], out=self.room("d", len(h), DIGITS * BASE))
        values += self.rows_of(self.start_of, target, "b")
        total -= np.log(np.exp(values, out=values) @ DIGIT_SUMS) @ np.ones(DIGITS, np.float32)
        return total / np.float32(math.log(10))

    def gradients(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over all predictions of the windows."""
        parts = [self.slopes(rows[i : i + AT_ONCE]) for i in range(0, len(rows), AT_ONCE)]
        return {n: sum(part[n] for part in parts) / np.float32(rows[:, 1:].size) for n in self.p}

    def slopes(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the summed loss over all predictions of a few windows."""
        p, room, (_, ones) = self.p, self.room, digit_tables()
        n, given, target = len(rows), rows[:, :-1].ravel(), rows[:, 1:].ravel()
        t, flat, cube = len(given), (len(given), WIDTH), (n, WINDOW, WIDTH)
        scale = np.float32(WIDTH**-0.5)
        mix = np.hstack([p["q"] * scale, p["k"], p["v"]])
        digits = self.rows_of(ones, given, "digits")
        x = np.matmul(digits, p["e"], out=room("x", *flat))
        x.reshape(cube)[:] += p["place"]
        made = np.matmul(x, mix, out=room("qkv", t, 3 * WIDTH)).reshape(n, WINDOW, -1)
        q, k, v = (made[..., i * WIDTH : (i + 1) * WIDTH] for i in range(3))
        a = np.matmul(q, k.transpose(0, 2, 1), out=room("a", n, WINDOW, WINDOW))
        a += self.mask
        np.exp(a, out=a)
        a /= a @ np.ones((WINDOW, 1), np.float32)
        z = np.matmul(a, v, out=room("z", *cube))
        h = np.matmul(z.reshape(flat), p["o"], out=room("h", *flat))
        h += x
        d = np.matmul(h, p["u"], out=room("d", t, DIGITS * BASE))
        d += self.rows_of(self.start_of, target, "b")
        np.exp(d, out=d)
        d *= np.matmul(1 / (d @ DIGIT_SUMS), DIGIT_SUMS.T, out=room("b", t, DIGITS * BASE))
        d -= self.rows_of(ones, target, "b")
        dh = np.matmul(d, p["u"].T, out=room("dh", *flat))
        g = {"u": h.T @ d, "o": z.reshape(flat).T @ dh}
        dz = np.matmul(dh, p["o"].T, out=room("dz", *flat)).reshape(cube)
        ds = np.matmul(dz, v.transpose(0, 2, 1), out=room("ds", n, WINDOW, WINDOW))
        ds -= np.einsum("nij,nij->ni", dz, z)[..., None]
        ds *= a
        back = room("back", n, WINDOW, 3 * WIDTH)
        for i, (left, right) in enumerate(((ds, k), (ds.transpose(0, 2, 1), q), (a.transpose(0, 2, 1), dz))):
            np.matmul(left, right, out=back[..., i * WIDTH : (i + 1) * WIDTH])
        back = back.reshape(t, -1)
        g |= dict(zip("qkv", np.hsplit(x.T @ back, 3)))
        g["q"] *= scale
        dh += np.matmul(back, mix.T, out=room("dx", *flat))
        return g | {"place": dh.reshape(cube).sum(0), "e": digits.T @ dh}

    def start_from(self, uses: np.ndarray) -> None:
        """Set what the digit predictors start from, given how often each subword id occurs."""
        ids = np.arange(BASE**DIGITS)
        for i, digit in enumerate(digits_of(ids)):
            counts = np.full((BASE**i, BASE), 0.05)
            np.add.at(counts, (ids // BASE ** (DIGITS - i), digit), uses)
            self.starts[i] = np.log(counts / counts.sum(-1, keepdims=True)).astype(np.float32)

    def weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.p.values()])

    def add(self, change: np.ndarray) -> None:
        """Change all weights, given in the order of ``weights``."""
        at = 0
        for w in self.p.values():
            w += change[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def learn(self, batches: Iterator[np.ndarray], first: float, last: float, steps: int) -> int:
        """One step of Adam for each batch of windows; returns how many windows there were.

        The learning rate falls from ``first`` to ``last`` over ``steps`` steps and then stays.
        """
        m, v = np.zeros((2, len(self.weights())), np.float32)
        seen = 0
        for step, rows in enumerate(batches, 1):
            seen += len(rows)
            rate = max(last, first + (last - first) * step / steps)
            g = np.concatenate([slope.ravel() for slope in self.gradients(rows).values()])
            m += np.float32(0.1) * (g - m)
            v += np.float32(0.01) * (g * g - v)
            self.add(np.float32(-rate / (1 - 0.9**step)) * m / (np.sqrt(v / np.float32(1 - 0.99**step)) + np.float32(1e-8)))
        return seen

    def score(self, texts: list[np.ndarray], at_once: int = AT_ONCE) -> np.ndarray:
        """log10 probability of each text, given as ids up to its end."""
        if not hasattr(self, "of_id"):
            self.tabulate()
        rows, fresh, text = windows(texts)
        order = np.argsort(~fresh[:, 0], kind="stable")  # windows without context come first
        rows, fresh, text = rows[order], fresh[order], text[order]
        points = np.concatenate([self.log10(rows[i : i + at_once], fresh[i : i + at_once]) for i in range(0, len(rows), at_once)])
        return np.bincount(np.repeat(text, fresh.sum(1)), points, len(texts))


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about TOGETHER bytes, so that a word that comes again is worked on once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slices(batch, "text"):
            held.append(part)
            if sum(p.nbytes for p in held) > TOGETHER:
                yield pa.concat_batches(held)
                held.clear()
    if held:
        yield pa.concat_batches(held)


def encode_texts(ranks_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to subword ids of two bytes each; the other columns pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in together(batches):
            ids = subwords_of(part.column("text"), ranks_path)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("learned"), ids], ["doc_id", "learned", "ids"])

    return run


def stored_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches, with their texts' subword ids."""
    for batch in batches:
        for part in slices(batch, "ids"):
            yield part, [np.frombuffer(b, np.uint16).astype(np.int64) for b in part.column("ids").to_pylist()]


def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """place and value: each subword id and its uses; each text's start mark counts as one."""
    uses = np.zeros(BASE**DIGITS, np.int64)
    for _, texts in stored_ids(batches):
        uses += np.bincount(np.concatenate(texts), minlength=len(uses))
        uses[START] += len(texts)
    yield places(uses)


def places(values: np.ndarray) -> pa.RecordBatch:
    """place and value of the values other than 0."""
    at = np.flatnonzero(values)
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(values[at], pa.int64())], ["place", "value"])


def summed(made: DataFrame, size: int) -> np.ndarray:
    """The values of all tasks, added up by place."""
    table = made.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, np.int64)
    total[table["place"].to_numpy()] = table["value"].to_numpy()
    return total


def packed(texts: list[np.ndarray], r: np.random.Generator) -> np.ndarray:
    """All texts in a row, each after a start mark, cut into windows in random order.

    Each id is predicted once; the last window is filled up from the beginning.
    """
    ids = np.concatenate([part for t in texts for part in ([START], t)]).astype(np.int64)
    count = max(1, math.ceil((len(ids) - 1) / WINDOW))
    rows = np.lib.stride_tricks.sliding_window_view(np.resize(ids, count * WINDOW + 1), WINDOW + 1)[::WINDOW]
    return rows[r.permutation(count)]


def fit_model(encoded: DataFrame) -> AttentionModel:
    """The model learned from all rows of ``encoded`` (ids).

    A small corpus is read by fewer tasks and several times, so that each task takes enough steps.
    """
    model = AttentionModel()
    uses = summed(encoded.mapInArrow(count_subwords, "place long, value long"), BASE**DIGITS)
    if not uses.any():
        return model
    model.start_from(uses)
    size = len(model.weights())
    for turn, (quarters, first, last) in enumerate(ROUNDS):
        steps = math.ceil(int(uses.sum()) * len(quarters) / 4 / WINDOW / BATCH)
        repeats, tasks = math.ceil(STEPS / steps), max(1, steps // STEPS)
        part = encoded.filter(F.pmod(F.xxhash64("ids"), F.lit(4)).isin(*quarters)).coalesce(tasks)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            r, own = np.random.default_rng(turn), deepcopy(model)

            def steps_of() -> Iterator[np.ndarray]:
                for _, texts in stored_ids(batches):
                    for _ in range(repeats):
                        rows = packed(texts, r)
                        yield from (rows[i : i + BATCH] for i in range(0, len(rows), BATCH))

            seen = own.learn(steps_of(), first, last, steps * repeats // tasks)
            change = np.rint((own.weights() - model.weights()).astype(np.float64) * PARTS).astype(np.int64)
            yield places(np.r_[change * seen, seen])

        total = summed(part.mapInArrow(learn, "place long, value long"), size + 1)
        if total[-1]:
            model.add(total[:-1] / total[-1] / PARTS)
    return model


def words_of(texts: pa.Array) -> pa.ListArray:
    """White-space words of each text, A-Z in lower case, and one empty word for its end."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), " ", "")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(ended))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word and uses, counted over about COUNTED words at a time."""
    held: list[pa.Array] = []

    def made() -> pa.RecordBatch:
        words, uses = pc.value_counts(pa.chunked_array(held, pa.string())).flatten()
        held.clear()
        return pa.RecordBatch.from_arrays([words.cast(pa.binary()), uses], ["word", "uses"])

    for batch in batches:
        for part in slices(batch, "text"):
            held.append(words_of(part.column("text")).flatten())
            if sum(map(len, held)) > COUNTED:
                yield made()
    yield made()


def commonest(counts: DataFrame, most: int = COMMON) -> dict[bytes, int]:
    """The words of the highest levels of frequency that together hold at most ``most`` words.

    counts has word and known. Levels are an eighth of a doubling wide, so there are a few
    hundred, whatever the corpus; no word is sorted and only the chosen ones are fetched.
    """
    level = F.floor(F.log2("known") * 8)
    chosen = held = None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held = (held or 0) + row["count"]
        if held > most:
            break
        chosen = row["level"]
    if chosen is None:
        return {}
    words = counts.filter(level >= chosen).select("word", "known").toArrow()
    return dict(zip(words["word"].to_pylist(), words["known"].to_pylist()))


SCORED = "doc_id long, word binary, uses long, n_tokens long, n_known long, base_score double"


def score_words(docs: pa.Array, texts: pa.Array, common: dict[bytes, float]) -> pa.RecordBatch:
    """Rows of SCORED: one per text with what its common words add up to, and one for each other word in it."""
    words = words_of(texts)
    text_of, made = pc.list_parent_indices(words).to_numpy(), words.flatten().dictionary_encode()
    codes, names = made.indices.to_numpy(), made.dictionary.cast(pa.binary())
    values = np.array([common.get(w, np.nan) for w in names.to_numpy(zero_copy_only=False).tolist()])[codes]
    rare = np.isnan(values)
    n_tokens, n_rare = np.bincount(text_of, minlength=len(texts)), np.bincount(text_of[rare], minlength=len(texts))
    sums = np.bincount(text_of, np.where(rare, 0.0, values), len(texts))
    pairs, uses = np.unique(text_of[rare].astype(np.int64) * len(names) + codes[rare], return_counts=True)
    # No word starts with a space, so a text's own row meets no count and stays with its text.
    own = pc.binary_join_element_wise("", docs.cast(pa.string()), " ").cast(pa.binary())
    none = np.zeros(len(pairs), np.int64)
    columns = [
        pa.concat_arrays([docs, docs.take(pa.array(pairs // len(names)))]),
        pa.concat_arrays([own, names.take(pa.array(pairs % len(names)))]),
        *(pa.array(np.r_[a, b]) for a, b in ((0 * n_tokens, uses), (n_tokens, none), (n_tokens - n_rare, none), (sums, 0.0 * none))),
    ]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in SCORED.split(", ")])


def score_texts(documents: DataFrame, training: Column, ranks_path: str) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score and score.

    Learns from the rows that ``training`` holds for. base_score sums add-one smoothed
    log10 word frequencies, score is the attention model's log10 probability of the
    text and its end. Null and empty texts have one token, their end; rows that repeat a
    doc_id are added up; other columns are left out.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    learned = documents.filter(training).select("doc_id", "text")
    counts = map_texts(learned.select("text"), count_words, "word binary, uses long").groupBy("word").agg(F.sum("uses").alias("known")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    floor = math.log10(total + distinct + 1)
    common = spark.sparkContext.broadcast({w: math.log10(n + 1) - floor for w, n in commonest(counts).items()})

    marked = documents.select("doc_id", F.coalesce(training, F.lit(False)).alias("learned"), "text")
    encoded = map_texts(marked, encode_texts(ranks_path), "doc_id long, learned boolean, ids binary").checkpoint()
    model = fit_model(encoded.filter("learned").select("ids"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in stored_ids(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(texts))], ["doc_id", "score"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in together(batches):
            yield score_words(part.column("doc_id"), part.column("text"), common.value)

    scored = map_texts(documents.select("doc_id", "text"), count, SCORED).join(counts, "word", "left")
    known = F.col("n_known") + F.when(F.col("known") > 0, F.col("uses")).otherwise(0)
    rare = F.col("uses") * (F.log10(F.coalesce("known", F.lit(0)) + 1) - F.lit(floor))
    parts = scored.select("doc_id", "n_tokens", known.alias("n_known"), (F.col("base_score") + rare).alias("base_score"), F.lit(0.0).alias("score"))
    none = [F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"), F.lit(0.0).alias("base_score")]
    parts = parts.unionByName(encoded.select("doc_id", "ids").mapInArrow(score, "doc_id long, score double").select("doc_id", *none, "score"))
    return parts.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    )


def score_report(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its scores, and whether it was held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(documents, ~held_out, ranks_path).select("doc_id", held_out.alias("held_out"), *columns)
