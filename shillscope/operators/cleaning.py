"""Review ingest: any review export to the standard clean review table.

Order of work: normalise header names, map aliases, fill missing core columns,
clean the text, drop short texts, normalise rating, date and label, then number
the kept rows in stored order. All of it is one narrow stage over the scan except
the numbering, which shuffles one small row per file segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.functions.normalize import DEFAULT_DATE, normalize_date, normalize_label, normalize_rating
from shillscope.functions.text import clean_text
from shillscope.operators.ordering import global_rank, sequential_ids
from shillscope.sources.tables import SOURCE_FILE, SOURCE_ROW

CORE_COLUMNS = ["review_id", "product_id", "reviewer_id", "review_text", "text_clean", "rating", "date", "is_fake"]

# Header aliases (matched after trimming, lower-casing and turning spaces into '_'),
# grouped by the standard column they stand for.
ALIASES: dict[str, list[str]] = {
    "product_id": ["asin", "product", "prod_id", "productid"],
    "review_text": ["reviewtext", "review", "text", "text_", "body", "content", "comment"],
    "rating": ["overall", "stars", "score"],
    "date": ["reviewtime", "unixreviewtime", "review_date"],
    "reviewer_id": ["reviewerid", "user_id", "userid"],
    "is_fake": ["label", "fake", "isfake", "is_fake"],
    "category": ["category"],
}

# Substrings that identify a text or product column when no alias is present.
TEXT_HINTS = ["text", "review", "comment"]
PRODUCT_HINTS = ["product", "asin", "id"]

MIN_TEXT_LENGTH = 5


def normalize_header(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def _pick(standard: str, candidates: list[str], fields: dict[str, T.DataType]) -> str | None:
    """Choose the column that becomes ``standard``.

    The standard name itself wins; otherwise the first alias present. For the date, a
    typed time (number, timestamp or date) beats a text rendering of the same moment.
    """
    if standard in fields:
        return standard
    present = [c for c in candidates if c in fields]
    if standard == "date":
        typed = [c for c in present if not isinstance(fields[c], T.StringType)]
        present = typed + [c for c in present if c not in typed]
    return present[0] if present else None


def resolve_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str | None]]:
    """Normalise headers and decide which input column feeds each core column.

    Returns the renamed frame and a map from core column to source column (None when
    the column must be filled with its default). Aliases that lose to another column
    stay as extra columns under their normalised names.
    """
    renamed = df.toDF(*[normalize_header(c) if not c.startswith("_src_") else c for c in df.columns])
    fields = {f.name: f.dataType for f in renamed.schema.fields}
    chosen: dict[str, str | None] = {}
    for standard, candidates in ALIASES.items():
        chosen[standard] = _pick(standard, candidates, fields)
    taken = {c for c in chosen.values() if c}
    if chosen["review_text"] is None:
        hits = [c for c in fields if c not in taken and any(h in c for h in TEXT_HINTS)]
        if not hits:
            raise ValueError(f"cannot find a review text column among {list(fields)}")
        chosen["review_text"] = hits[0]
        taken.add(hits[0])
    if chosen["product_id"] is None:
        hits = [
            c
            for c in fields
            if c not in taken and not c.startswith("_src_") and any(h in c for h in PRODUCT_HINTS)
        ]
        chosen["product_id"] = hits[0] if hits else None
    return renamed, chosen


def keep_where(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated on ``df``'s own output.

    A plain filter on a computed column is pushed below the projection that computes it
    (and below any shuffle under that), so the expression runs twice, the first time
    before the rows are spread. Exploding a zero-or-one element array keeps the test
    above the projection, where the column is computed once.
    """
    flag = "_keep_row"
    return df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(flag)).drop(flag)


def clean_reviews(
    raw: DataFrame,
    min_text_length: int = MIN_TEXT_LENGTH,
    with_ids: bool = True,
    order_by: list | None = None,
    default_date: dt.datetime | None = DEFAULT_DATE,
    keep_position: bool = False,
) -> DataFrame:
    """The standard clean review table.

    Columns: review_id, product_id, reviewer_id, review_text, text_clean, rating, date,
    is_fake, then the remaining input columns in input order. Rows whose cleaned text is
    shorter than ``min_text_length`` are dropped; repeated rows are kept.

    review_id is 'r' plus the zero-padded position among kept rows. Without ``order_by``
    the position follows stored order and ``raw`` must come from
    ``read_table(..., with_position=True)``; with ``order_by`` it follows that total order.
    ``with_ids=False`` skips the numbering for jobs that never use the id;
    ``keep_position`` then keeps the scan position columns.
    """
    df, chosen = resolve_columns(raw)
    fields = {f.name: f.dataType for f in df.schema.fields}
    used = {c for c in chosen.values() if c}

    def src(name: str):
        return F.col(f"`{chosen[name]}`") if chosen[name] else None

    product = src("product_id").cast("string") if chosen["product_id"] else F.lit("product_unknown")
    reviewer = src("reviewer_id").cast("string") if chosen["reviewer_id"] else F.lit("reviewer_unknown")
    text = F.coalesce(src("review_text").cast("string"), F.lit(""))
    rating = normalize_rating(src("rating"), fields[chosen["rating"]]) if chosen["rating"] else F.lit(3.0)
    date = (
        normalize_date(src("date"), fields[chosen["date"]], default_date)
        if chosen["date"]
        else F.lit(default_date).cast("timestamp_ntz")
    )
    label = normalize_label(src("is_fake")) if chosen["is_fake"] else F.lit(-1).cast("int")

    extras = [c for c in df.columns if c not in used and not c.startswith("_src_") and c not in CORE_COLUMNS]
    if chosen["category"]:
        extras = [c for c in df.columns if (c in extras or c == chosen["category"]) and not c.startswith("_src_")]
    position = [c for c in (SOURCE_FILE, SOURCE_ROW) if c in df.columns]

    core = df.select(
        product.alias("product_id"),
        reviewer.alias("reviewer_id"),
        text.alias("review_text"),
        clean_text(text).alias("text_clean"),
        rating.alias("rating"),
        date.alias("date"),
        label.alias("is_fake"),
        *[F.col(f"`{c}`").alias("category" if c == chosen["category"] else c) for c in extras],
        *position,
    )
    core = keep_where(core, F.length("text_clean") >= min_text_length)
    extra_names = ["category" if c == chosen["category"] else c for c in extras]

    if not with_ids:
        return core.select(*CORE_COLUMNS[1:], *extra_names, *(position if keep_position else []))
    if order_by is not None:
        numbered = global_rank(core, order_by, "_pos").withColumn("_pos", F.col("_pos") - 1)
    else:
        if not position:
            raise ValueError("stored order needs scan positions; read with with_position=True or pass order_by")
        numbered = sequential_ids(core, "_pos")
    return numbered.select(
        F.format_string("r%07d", F.col("_pos")).alias("review_id"), *CORE_COLUMNS[1:], *extra_names
    )


def labeled_rows(reviews: DataFrame, label: str = "is_fake") -> DataFrame:
    """Reviews with a known label (0 or 1); none when the label column is absent."""
    if label not in reviews.columns:
        return reviews.limit(0)
    return reviews.filter(F.col(label) >= 0)
