"""Reading headed CSV files whose encoding isn't stated.

Exports come in UTF-8 or Latin-1. The bytes of a file tell: what isn't valid UTF-8 is
Latin-1. That test runs line by line over all splits, and each file is then read once in
its own encoding. Quoted fields may hold line breaks, so a file is read by one task; large
exports should come in several files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: RFC 4180 fields, taken as they are: quotes doubled, padding and backslashes kept.
FORMAT = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def file_encodings(spark: SparkSession, path: str) -> dict[str, str]:
    """The encoding of each file at ``path``, a file or a folder."""
    try:
        lines = spark.read.text(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no CSV files at {path}") from exc
    # The text reader keeps the bytes of a line as they are.
    valid = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(F.is_valid_utf8("value")).alias("utf8"))
    return {unquote(r["file"]): "UTF-8" if r["utf8"] else "ISO-8859-1" for r in valid.collect()}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the CSV files at ``path``, every column as text and empty fields as NULL.

    Files of one encoding must have the same header; a column that only files of the other
    encoding have is NULL in the rest. A missing path, or files without a line, is an error.
    """
    files: dict[str, list[str]] = {}
    for file, encoding in sorted(file_encodings(spark, path).items()):
        files.setdefault(encoding, []).append(file)
    if not files:
        raise FileNotFoundError(f"no CSV files with a header at {path}")
    reader = spark.read.options(header="true", multiLine="true", enforceSchema="false", inferSchema="false", **FORMAT)
    parts = [reader.option("encoding", encoding).csv(names) for encoding, names in files.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in rows.columns])
