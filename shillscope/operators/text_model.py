"""Fake-review text model: n-gram vocabulary, TF-IDF, logistic regression, scoring.

The fitted model is a plain table (term, doc_freq, idf, coef, intercept), at most
``max_terms`` rows. All terms of a text are in its row, so scoring needs no shuffle: each
task looks up the terms of a whole Arrow batch of texts and sums them per row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.functions.numeric import round_half_even, sigmoid
from shillscope.functions.text import ngram_terms

MAX_TERMS = 10_000
MODEL_COLUMNS = ["term", "doc_freq", "idf", "coef", "intercept"]


def term_occurrences(df: DataFrame, key_cols: list[str], text_col: str = "text_clean") -> DataFrame:
    """Long table (key_cols..., term, tf): each distinct unigram and bigram of a text with its count."""
    terms = df.select(*key_cols, F.explode(ngram_terms(F.col(text_col))).alias("term"))
    return terms.groupBy(*key_cols, "term").agg(F.count(F.lit(1)).cast("int").alias("tf"))


def ngram_vocabulary(texts: DataFrame, min_df: int = 2, max_terms: int = MAX_TERMS) -> DataFrame:
    """Terms found in at least ``min_df`` texts, the ``max_terms`` most frequent overall.

    Ties on total frequency go to the smaller term in byte order. Every input row is one
    text, repeated rows included. The top-k is a per-partition top-k merged once.
    """
    occ = term_occurrences(texts.select("text_clean").withColumn("_row", F.monotonically_increasing_id()), ["_row"])
    stats = occ.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("total_freq"))
    return (
        stats.filter(F.col("doc_freq") >= min_df)
        .orderBy(F.desc("total_freq"), F.asc("term"))
        .limit(max_terms)
    )


def idf_column(n_docs: F.Column, doc_freq: F.Column) -> F.Column:
    """Smoothed inverse document frequency: ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + doc_freq)) + F.lit(1.0)


def tfidf_weights(texts: DataFrame, vocabulary: DataFrame, key: str = "review_id") -> DataFrame:
    """Long TF-IDF table (key, term, weight) of every text over the vocabulary.

    weight = (1 + ln tf) x idf, divided by the L2 norm of the text's values. Texts with
    no vocabulary term have no rows. The vocabulary is capped at ``MAX_TERMS`` rows, so
    broadcasting it is safe.
    """
    n_docs = texts.agg(F.count(F.lit(1)).alias("n_docs"))
    vocab = vocabulary.crossJoin(n_docs).select("term", idf_column(F.col("n_docs"), F.col("doc_freq")).alias("idf"))
    occ = term_occurrences(texts, [key]).join(F.broadcast(vocab), "term")
    raw = occ.withColumn("raw", (F.lit(1.0) + F.log("tf")) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(_by(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"))


def _by(key: str) -> Window:
    return Window.partitionBy(key)


class TermTable:
    """A stored text model as arrays, looked up for a whole batch of texts at once.

    Words are numbered; a term of two words is found by the pair of their numbers.
    """

    def __init__(self, model: DataFrame) -> None:
        rows = model.select("term", "idf", "coef", "intercept").toPandas()
        self.intercept = float(rows["intercept"].iloc[0])
        rows = rows.dropna(subset=["term"]).reset_index(drop=True)
        parts = rows["term"].str.split(" ")
        self.words = pa.array(sorted({w for p in parts for w in p}), pa.string())
        number = {w: i for i, w in enumerate(self.words.to_pylist())}
        # A single word is paired with the number after the last word.
        codes = np.array([self.pair(number[p[0]], number[p[1]] if len(p) > 1 else len(number)) for p in parts], np.int64)
        order = np.argsort(codes)
        self.codes = codes[order]
        self.idf, self.coef = rows["idf"].to_numpy(float)[order], rows["coef"].to_numpy(float)[order]

    def pair(self, first, second):
        return first * (len(self.words) + 1) + second

    def logits(self, texts: pa.Array) -> np.ndarray:
        """z of each cleaned text."""
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        n, tokens = len(texts), pc.list_flatten(split)
        if not len(self.codes):
            return np.full(n, self.intercept)
        number = pc.fill_null(pc.index_in(tokens, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(n), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        single = number >= 0
        double = single[:-1] & single[1:] & (row[:-1] == row[1:])
        codes = np.r_[self.pair(number[single], len(self.words)), self.pair(number[:-1][double], number[1:][double])]
        rows = np.r_[row[single], row[:-1][double]]
        place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[place] == codes
        found, tf = np.unique(rows[known] * len(self.codes) + place[known], return_counts=True)
        text, term = np.divmod(found, len(self.codes))
        raw = (1 + np.log(tf)) * self.idf[term]
        squares = np.bincount(text, raw * raw, n)
        return self.intercept + np.bincount(text, raw * self.coef[term], n) / np.sqrt(np.where(squares > 0, squares, 1))


def add_text_logits(texts: DataFrame, model: DataFrame) -> DataFrame:
    """texts with z, the log-odds of each ``text_clean`` under a stored model table.

    z = intercept + sum(w x coef) with w the L2-normalised (1 + ln tf) x idf of the
    text's known terms; z = intercept when the text has no known term. Every row is scored
    where it is; the model, at most ``MAX_TERMS`` rows, travels to the tasks.
    """
    table = TermTable(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = pa.array(table.logits(batch.column("text_clean")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, z], [*batch.schema.names, "z"])

    return texts.mapInArrow(score, T.StructType([*texts.schema.fields, T.StructField("z", T.DoubleType())]))


def add_fake_prob(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """reviews with fake_prob = sigmoid(z) rounded to 4 places."""
    return add_text_logits(reviews, model).withColumn("fake_prob", round_half_even(sigmoid(F.col("z")), 4)).drop("z")


def score_texts(reviews: DataFrame, model: DataFrame, key_cols: list[str] = ["review_id", "product_id"]) -> DataFrame:
    """The key columns and fake_prob of every review."""
    return add_fake_prob(reviews.select(*key_cols, "text_clean"), model).drop("text_clean")


def top_terms(model: DataFrame, k: int = 25) -> DataFrame:
    """The k largest (fake) and k smallest (genuine) coefficients, ranked, coef to 4 places."""
    def side(direction: str, order):
        top = model.orderBy(order, F.asc("term")).limit(k)
        return top.select(
            F.lit(direction).alias("direction"),
            F.row_number().over(Window.orderBy(order, F.asc("term"))).cast("int").alias("rank"),
            "term",
            round_half_even(F.col("coef"), 4).alias("coef"),
        )

    return side("fake", F.desc("coef")).unionByName(side("genuine", F.asc("coef")))


def load_text_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored text model table; a missing or malformed model is an error."""
    try:
        model = spark.read.parquet(path)
    except Exception as exc:
        raise FileNotFoundError(f"no stored text model at {path}") from exc
    missing = [c for c in MODEL_COLUMNS if c not in model.columns]
    if missing:
        raise ValueError(f"stored text model at {path} lacks columns {missing}")
    return model.select(*MODEL_COLUMNS)


def class_weights(labelled: DataFrame, label: str = "is_fake") -> DataFrame:
    """Balanced row weight per class: N / (k x n_class)."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everyone = Window.partitionBy()
    # One row per class: a window over the whole (tiny) table is fine.
    return counts.select(
        F.col(label).cast("int").alias(label),
        "n",
        (F.sum("n").over(everyone) / (F.count(F.lit(1)).over(everyone) * F.col("n"))).alias("weight"),
    )

