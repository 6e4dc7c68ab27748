"""Fusing text, temporal, five-star and burst signals into a 0-100 hype score.

All inputs are product-level tables produced by aggregations keyed by
product_id, so the joins line up with the existing hash partitioning and add no
shuffle of review rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shillscope.functions.numeric import round_half_even, unit_hash

# Signal weights of the hype score, in the order text, temporal, five-star share, burst ratio.
HYPE_WEIGHTS = {"text_score": 0.45, "temporal_score": 0.35, "five_star_pct": 0.10, "burst_ratio": 0.10}

# Upper bounds (inclusive) of the Low and Medium hype levels.
LOW_MAX = 32.0
MEDIUM_MAX = 65.0

SCORE_COLUMNS = [
    "product_id",
    "text_score",
    "temporal_score",
    "is_anomaly",
    "five_star_pct",
    "burst_ratio",
    "total_reviews",
    "daily_mean",
    "daily_max",
    "hype_score",
    "risk_level",
]


def hype_score(weights: dict[str, float] = HYPE_WEIGHTS) -> Column:
    """r2(clip(100 x weighted sum, 0, 100)); NULL when any input is NULL."""
    total = None
    for name, w in weights.items():
        term = F.lit(w) * F.col(name)
        total = term if total is None else total + term
    raw = F.lit(100.0) * total
    clipped = F.when(raw.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
    return round_half_even(clipped, 2)


def hype_risk_level(score: Column) -> Column:
    """Low up to 32, Medium up to 65, High above; NULL for a NULL score."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score <= LOW_MAX, "Low")
        .when(score <= MEDIUM_MAX, "Medium")
        .otherwise("High")
    )


def standin_anomaly_scores(products: DataFrame, seed: int = 42, flag_at: float = 0.85) -> DataFrame:
    """Reproducible placeholder anomaly scores for runs without a fitted forest.

    temporal_score = r4(hash('<seed>:' + product_id) / 2^32); is_anomaly when >= flag_at.
    """
    score = round_half_even(unit_hash(f"{seed}:", F.col("product_id")), 4)
    return products.select(
        "product_id", score.alias("temporal_score"), (score >= flag_at).cast("int").alias("is_anomaly")
    )


def fuse_signals(text_scores: DataFrame, anomaly_scores: DataFrame, features: DataFrame) -> DataFrame:
    """Product scores: text scores inner-joined to anomaly scores, left-joined to features."""
    feats = features.select("product_id", "five_star_pct", "burst_ratio", "total_reviews", "daily_mean", "daily_max")
    fused = (
        text_scores.select("product_id", "text_score")
        .join(anomaly_scores.select("product_id", "temporal_score", "is_anomaly"), "product_id")
        .join(feats, "product_id", "left")
    )
    scored = fused.withColumn("hype_score", hype_score())
    return scored.withColumn("risk_level", hype_risk_level(F.col("hype_score"))).select(*SCORE_COLUMNS)
