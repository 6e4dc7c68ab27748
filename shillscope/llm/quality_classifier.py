"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; ordinary web text is unlabelled, a mix of good and
bad. A small network minimises the non-negative unbiased risk: the unlabelled part of
the risk less what the positives in it account for, never below zero, with the class
prior as the share of good texts.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.llm.batches import add_columns

#: Bytes that are counted one by one; the rest of ASCII is counted by class.
SIGNS = b"*$%&#|!<>=@_~^{}[]\\/+-;:,.?\"'()\n\t "
FEATURES = len(SIGNS) + 7
#: Texts of each kind that the classifier is fitted on, at most.
SAMPLE = 10_000

BYTE_CLASS = np.full(256, len(SIGNS) + 3)
for _first, _last, _place in ((b"a", b"z", 0), (b"A", b"Z", 1), (b"0", b"9", 2)):
    BYTE_CLASS[_first[0] : _last[0] + 1] = len(SIGNS) + _place
for _i, _sign in enumerate(SIGNS):
    BYTE_CLASS[_sign] = _i


def text_features(text: str | None) -> np.ndarray:
    """How a text looks: shares of signs and letter cases, and how its words repeat."""
    data = (text or "").encode()
    out = np.zeros(FEATURES)
    if data:
        shares = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=len(SIGNS) + 4) / len(data)
        out[: len(shares)] = np.log1p(100 * shares)
    words = data.split()
    if words:
        out[-3:] = len(set(words)) / len(words) ** 0.9, sum(map(eq, words, words[1:])) / len(words), np.log(len(words))
    return out


class PositiveUnlabelledNet:
    """One hidden layer, fitted by Adam on the non-negative unbiased risk."""

    def __init__(self, hidden: int = 24, seed: int = 7) -> None:
        self.random = np.random.default_rng(seed)
        self.hidden = hidden

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, batch: int = 512) -> PositiveUnlabelledNet:
        both = np.vstack([positive, unlabelled])
        self.mean, self.scale = both.mean(0), both.std(0) + 1e-3
        self.w1 = self.random.normal(0, both.shape[1] ** -0.5, (both.shape[1], self.hidden))
        self.b1, self.w2, self.b2 = np.zeros(self.hidden), self.random.normal(0, self.hidden**-0.5, self.hidden), np.zeros(1)
        names = ["w1", "b1", "w2", "b2"]
        moments = {n: [np.zeros_like(getattr(self, n)), np.zeros_like(getattr(self, n))] for n in names}
        for step in range(1, steps + 1):
            p = positive[self.random.integers(len(positive), size=batch)]
            u = unlabelled[self.random.integers(len(unlabelled), size=batch)]
            x = (np.vstack([p, u]) - self.mean) / self.scale
            h = np.tanh(x @ self.w1 + self.b1)
            s = 1 / (1 + np.exp(-np.clip(h @ self.w2 + self.b2, -30, 30)))
            # With the sigmoid loss, a score s costs 1 - s as a positive and s as a negative.
            negative_risk = s[batch:].mean() - prior * s[:batch].mean()
            slope = np.zeros(2 * batch)
            if negative_risk >= 0:
                slope[:batch], slope[batch:] = -2 * prior / batch, 1 / batch
            else:  # the estimate fell below zero: undo the overfit instead
                slope[:batch], slope[batch:] = prior / batch, -1 / batch
            dz = slope * s * (1 - s)
            dh = np.outer(dz, self.w2) * (1 - h * h)
            for n, g in zip(names, (x.T @ dh, dh.sum(0), h.T @ dz, dz.sum(keepdims=True))):
                m, v = moments[n]
                w = getattr(self, n)
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, the same ones whenever the doc_ids are the same."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def add_features(documents: DataFrame, text: str = "text") -> DataFrame:
    field = T.StructField("features", T.ArrayType(T.DoubleType()))
    return add_columns(documents, text, T.StructType([field]), lambda: lambda texts: [[text_features(t) for t in texts]])


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PositiveUnlabelledNet | None:
    """Fit on at most ``sample`` labelled rows and as many unlabelled documents.

    labels has doc_id and quality (1 good); null labels are ignored. The prior is the
    share of good rows among the labelled ones; only the texts of good rows are used as
    labelled. None if there are no good rows to learn from.
    """
    known = sampled(labels.filter("quality is not null").select("doc_id", "quality"), sample)
    some = sampled(documents.select("doc_id"), sample).select("doc_id", F.lit(-1).alias("quality"))
    chosen = F.broadcast(known.unionByName(some))
    texts = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")
    rows = add_features(texts).select("quality", "features").toPandas()
    kind = rows["quality"].to_numpy()
    if not (kind == 1).any():
        return None
    features = np.stack(rows["features"].to_list())
    prior = float((kind == 1).sum() / (kind >= 0).sum())
    return PositiveUnlabelledNet().fit(features[kind == 1], features[kind == -1], min(prior, 0.99))


def score_quality(documents: DataFrame, model: PositiveUnlabelledNet | None, text: str = "text") -> DataFrame:
    """documents with ``score``, 0 to 1, higher for better texts.

    Null and empty texts are scored by their all-zero features. Without a model every
    score is 0.5. A column already named ``score`` is replaced.
    """

    def work(texts: list) -> list[list]:
        if model is None or not texts:
            return [[0.5] * len(texts)]
        return [model.scores(np.stack([text_features(t) for t in texts])).tolist()]

    return add_columns(documents, text, T.StructType([T.StructField("score", T.DoubleType())]), lambda: work)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its quality score and verdict, and whether its label was held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(documents.filter(~held_out), labels.filter(~held_out))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
