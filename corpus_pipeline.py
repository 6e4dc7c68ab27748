"""Text corpus preparation: filter, deduplicate, decontaminate, redact and tokenise.

Each stage takes the documents that the stage before it kept and stores its own result;
all but the last return the columns of the documents table. Null and empty texts are harmless,
have no copies, passages or secrets, and become no tokens, so they pass through all stages;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shillscope.llm.byte_bpe import decode_column, encode_column
from shillscope.llm.decontaminate import find_contamination
from shillscope.llm.near_duplicates import find_near_duplicates
from shillscope.llm.queries import rank_file
from shillscope.llm.secrets import redact_secrets
from shillscope.llm.toxicity import fit_toxicity, score_toxicity
from shillscope.sources.tables import new_workspace, read_table, stage_table

#: Percentage of shared five-word shingles from which documents count as near duplicates.
ALIKE = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model doesn't reject."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = max(docs.columns, key=len) + "_"  # longer than any name in use
    return score_toxicity(docs, model, into=score).filter(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    copies = find_near_duplicates(docs, ALIKE).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any passage of a benchmark item."""
    leaks = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return redact_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, with doc_id and source; tokens that don't decode to the text are an error.

    The tokens are stored before they are decoded, so a task never needs two Python workers at once.
    """
    encoded = encode_column(docs.select("doc_id", "source", "text"), rank_file())
    encoded = stage_table(encoded, f"{new_workspace(spark, 'tokens')}/encoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    wrong = F.raise_error(F.concat(F.lit("tokens don't decode to the text of document "), F.col("doc_id").cast("string")))
    tokens = F.when(same, F.col("token_ids")).otherwise(wrong).alias("token_ids")
    return decode_column(encoded, rank_file()).select("doc_id", "source", tokens)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage is stored and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
