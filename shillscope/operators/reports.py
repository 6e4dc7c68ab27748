"""Product-level reports over the product score table.

The score table has one row per product. Rankings use ``global_rank`` (range
partitioned, never a single-task window); distributions are single aggregates
whose output size is fixed by the number of levels and bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shillscope.functions.numeric import round_half_even
from shillscope.operators.ordering import global_rank
from shillscope.operators.temporal import MODEL_FEATURES

LEVELS = ["High", "Medium", "Low"]


def top_products(scores: DataFrame, k: int = 5) -> DataFrame:
    """The k highest hype scores (ties by product id): rank, id, score, level, volume, peak."""
    order = [F.desc("hype_score"), F.asc("product_id")]
    top = scores.filter(F.col("hype_score").isNotNull()).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "hype_score",
        "risk_level",
        "total_reviews",
        "daily_max",
    )


def ranked_products(scores: DataFrame) -> DataFrame:
    """Every product with its 1-based rank by hype score (NULL last, ties by id)."""
    ranked = global_rank(scores, [F.desc_nulls_last("hype_score"), F.asc("product_id")], "rank")
    return ranked.select(
        F.col("rank").cast("long").alias("rank"),
        "product_id",
        "risk_level",
        "hype_score",
        "text_score",
        "temporal_score",
        round_half_even(F.lit(100.0) * F.col("five_star_pct"), 1).alias("five_star_pct_display"),
        "burst_ratio",
        "total_reviews",
        "daily_max",
    )


def filter_leaderboard(
    scores: DataFrame, levels: list[str] = LEVELS, lo: float = 0.0, hi: float = 100.0
) -> DataFrame:
    """Products in ``levels`` with lo <= hype_score <= hi, by score; five-star share as text."""
    kept = scores.filter(F.col("risk_level").isin(levels) & F.col("hype_score").between(lo, hi))
    ranked = global_rank(kept, [F.desc("hype_score"), F.asc("product_id")], "position")
    pct = round_half_even(F.lit(100.0) * F.col("five_star_pct"), 1)
    return ranked.select(
        F.col("position").cast("long").alias("position"),
        "product_id",
        "hype_score",
        "risk_level",
        "text_score",
        "temporal_score",
        F.when(pct.isNotNull(), F.format_string("%.1f%%", pct)).alias("five_star_text"),
        "burst_ratio",
        "total_reviews",
        "daily_max",
    )


def risk_distribution(scores: DataFrame) -> DataFrame:
    """Rows High, Medium, Low and Total: product count and share (0 when there are none)."""
    counts = scores.agg(
        *[F.count_if(F.col("risk_level") == lvl).alias(lvl) for lvl in LEVELS],
        F.count(F.lit(1)).alias("Total"),
    )
    rows = [
        F.struct(
            F.lit(name).alias("risk_level"),
            F.col(name).cast("long").alias("n"),
            F.coalesce(F.try_divide(F.col(name).cast("double"), F.col("Total")), F.lit(0.0)).alias("share"),
        )
        for name in [*LEVELS, "Total"]
    ]
    return counts.select(F.inline(F.array(*rows)))


def score_histogram(
    scores: DataFrame, lo: float = 0.0, hi: float = 100.0, bins: int = 20, by: str | None = "risk_level",
    groups: list[str] = LEVELS, col: str = "hype_score",
) -> DataFrame:
    """Equal-width histogram, zero-filled; the top edge falls in the last bin.

    The grid (groups x bins) is built from the parameters, so its size is fixed.
    """
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    keys = [by] if by else []
    counts = scores.filter(F.col(col).isNotNull()).groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spark = scores.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if by:
        grid = spark.createDataFrame([(g,) for g in groups], f"{by} string").crossJoin(grid)
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.lit(lo) + F.lit(width) * (F.col("bin") - 1)).alias("lo"),
        (F.lit(lo) + F.lit(width) * F.col("bin")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    return out


def score_box_stats(scores: DataFrame) -> DataFrame:
    """Per risk level present: n, min, linear quartiles, max and mean of hype_score.

    Hype scores carry two decimals in [0, 100], so the exact percentile state holds at
    most 10,001 distinct values per level.
    """
    s = F.col("hype_score")
    q = F.percentile(s, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        scores.filter(s.isNotNull())
        .groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("n"), F.min(s).alias("min"), q.alias("_q"), F.max(s).alias("max"), F.avg(s).alias("mean"))
        .select(
            "risk_level",
            "n",
            "min",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
            "max",
            "mean",
        )
    )


# Display names of the four hype signals, in chart order.
SIGNALS = [
    ("Text Fake Prob", "text_score"),
    ("Temporal Anomaly", "temporal_score"),
    ("5-Star %", "five_star_pct"),
    ("Burst Ratio", "burst_ratio"),
]


def signal_breakdown(scores: DataFrame) -> DataFrame:
    """Four rows per product: each signal on a 0-100 scale, banded high / medium / low."""
    rows = []
    for label, c in SIGNALS:
        v = F.least(F.lit(100.0) * F.coalesce(F.col(c), F.lit(0.0)), F.lit(100.0))
        rows.append(F.struct(F.lit(label).alias("signal"), v.alias("value")))
    long = scores.select("product_id", F.inline(F.array(*rows)))
    band = F.when(F.col("value") > 60, "high").when(F.col("value") > 35, "medium").otherwise("low")
    return long.withColumn("band", band)


def explain_products(scores: DataFrame) -> DataFrame:
    """Ordered plain-language reasons per product; 'none' when no signal fires."""
    reasons = [
        (
            "text",
            F.col("text_score") > 0.45,
            F.col("text_score"),
            F.format_string("Review texts read as fake: mean fake probability %.2f", F.col("text_score")),
        ),
        (
            "burst_peak",
            F.col("temporal_score") > 0.55,
            F.col("daily_max").cast("double"),
            F.format_string("Unusual arrival pattern, peaking at %d reviews in one day", F.col("daily_max")),
        ),
        (
            "five_star",
            F.col("five_star_pct") > 0.7,
            F.col("five_star_pct"),
            F.format_string("%.1f%% of reviews are five stars", F.col("five_star_pct") * 100),
        ),
        (
            "burst_days",
            F.col("burst_ratio") > 0.25,
            F.col("burst_ratio"),
            F.format_string("%.1f%% of active days are review bursts", F.col("burst_ratio") * 100),
        ),
    ]
    fired = F.array_compact(
        F.array(
            *[
                F.when(test, F.struct(F.lit(name).alias("reason"), value.alias("value"), msg.alias("message")))
                for name, test, value, msg in reasons
            ]
        )
    )
    none = F.array(
        F.struct(
            F.lit("none").alias("reason"),
            F.lit(None).cast("double").alias("value"),
            F.lit("No strong manipulation signal").alias("message"),
        )
    )
    chosen = F.when(F.size(fired) > 0, fired).otherwise(none)
    return scores.select("product_id", F.posexplode(chosen).alias("_pos", "_r")).select(
        "product_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_r.reason").alias("reason"),
        F.col("_r.value").alias("value"),
        F.col("_r.message").alias("message"),
    )


def anomaly_feature_contrast(features: DataFrame, flags: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Per feature: mean among anomalous and among normal products, their ratio and band.

    Features are 4-place values, so means are taken over exact scaled integers.
    """
    joined = features.join(flags.select("product_id", "is_anomaly"), "product_id")
    a = F.col("is_anomaly") == 1
    aggs = []
    for c in columns:
        scaled = F.rint(F.col(c).cast("double") * 1e4)
        aggs += [
            F.sum(F.when(a, scaled)).alias(f"sa_{c}"),
            F.count(F.when(a & F.col(c).isNotNull(), 1)).alias(f"na_{c}"),
            F.sum(F.when(~a, scaled)).alias(f"sn_{c}"),
            F.count(F.when(~a & F.col(c).isNotNull(), 1)).alias(f"nn_{c}"),
        ]
    stats = joined.agg(*aggs)
    rows = []
    for c in columns:
        anom = round_half_even(F.try_divide(F.col(f"sa_{c}"), F.col(f"na_{c}")) / 1e4, 4)
        norm = round_half_even(F.try_divide(F.col(f"sn_{c}"), F.col(f"nn_{c}")) / 1e4, 4)
        rows.append(F.struct(F.lit(c).alias("feature"), anom.alias("anomalous"), norm.alias("normal")))
    long = stats.select(F.inline(F.array(*rows)))
    ratio = round_half_even(F.col("anomalous") / (F.col("normal") + F.lit(1e-9)), 2)
    band = F.when(ratio.isNull(), F.lit(None)).when(ratio > 1.2, "high").when(ratio > 0.9, "mid").otherwise("low")
    return long.withColumn("ratio", ratio).withColumn("band", band)
