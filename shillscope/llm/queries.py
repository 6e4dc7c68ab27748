"""Jobs over a data folder: each reads its tables and runs one operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shillscope.llm.attention_lm import score_report
from shillscope.llm.byte_bpe import round_trip_report
from shillscope.llm.decontaminate import contamination_report
from shillscope.llm.lexical_search import rank_documents
from shillscope.llm.manifest import manifest_report
from shillscope.llm.near_duplicates import near_duplicate_report
from shillscope.llm.quality_classifier import quality_report
from shillscope.llm.repeated_passages import repeat_removal_report
from shillscope.llm.repetition import repetition_report
from shillscope.llm.secrets import secret_report
from shillscope.llm.toxicity import toxicity_report
from shillscope.llm.vector_search import neighbour_report
from shillscope.sources.tables import read_table


def rank_file() -> str:
    """The byte-level BPE rank file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random keys found in every document."""
    return secret_report(read_table(spark, data_dir, "documents"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return repeat_removal_report(read_table(spark, data_dir, "documents"))


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under word counts and an attention model."""
    return score_report(read_table(spark, data_dir, "documents"), rank_file())


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_report(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the good labelled ones."""
    return quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE tokens of every document, and what they decode to."""
    return round_trip_report(read_table(spark, data_dir, "documents"), rank_file())


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    return repetition_report(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and inclusion proof of every document, and which ones a tampered copy would fail."""
    return manifest_report(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most like every fiftieth one, among all."""
    return neighbour_report(read_table(spark, data_dir, "embeddings"))


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
