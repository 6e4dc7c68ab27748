"""Per-product review arrival features.

Plan shape: reviews are aggregated to (product, day) first, with map-side partial
aggregation, so a product holding a large share of all reviews is cut down to one
row per active day before anything is keyed by product alone. Every later step
(percentiles, lags, rolling means, the product table) works on that daily table,
which is keyed by product after a single shuffle, so the product-level aggregate
reuses that partitioning and needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shillscope.functions.numeric import exact_std, round_half_even, safe_ratio

# The twelve features the anomaly model reads (total_reviews is reported, not modelled).
MODEL_FEATURES = [
    "daily_mean",
    "daily_std",
    "daily_max",
    "days_with_reviews",
    "daily_cv",
    "review_velocity",
    "burst_days",
    "burst_ratio",
    "inter_gap_mean",
    "inter_gap_std",
    "rating_std",
    "five_star_pct",
]

FEATURE_COLUMNS = ["product_id", "total_reviews", *MODEL_FEATURES]


DAILY_SUMS = ["cnt", "rating_sum", "rating_sq", "five_star"]


def daily_counts(reviews: DataFrame, with_sums: bool = False, by: list[str] | None = None, sums: list[str] | None = None) -> DataFrame:
    """One row per (product_id, day) with at least one review: cnt and rating_mean.

    Reviews without a product are left out (grouping would otherwise form a NULL
    product). ``with_sums`` keeps the running sums later steps fuse into one pass:
    rating_sum, rating_sq and five_star. ``by`` splits a day's row by further columns, and
    ``sums`` adds the sums of others.
    """
    r = F.col("rating")
    daily = (
        reviews.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", F.to_date("date").alias("day"), *(by or []))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.sum(r).alias("rating_sum"),
            F.sum(r * r).alias("rating_sq"),
            F.count_if(r == 5.0).alias("five_star"),
            *[F.sum(c).alias(c) for c in sums or []],
        )
        .withColumn("rating_mean", F.col("rating_sum") / F.col("cnt"))
    )
    if with_sums:
        return daily
    return daily.select("product_id", "day", "cnt", "rating_mean")


def _by_product() -> Window:
    return Window.partitionBy("product_id")


def with_q75(daily: DataFrame) -> DataFrame:
    """Adds q75: the product's linearly interpolated 75th percentile of daily cnt.

    A product has at most one row per calendar day, so each window partition is small
    whatever the product's review volume.
    """
    return daily.withColumn("q75", F.percentile(F.col("cnt").cast("double"), F.lit(0.75)).over(_by_product()))


def flag_burst_days(daily: DataFrame, factor: float = 2.0, floor: float = 3.0) -> DataFrame:
    """Daily rows plus q75 and is_burst: cnt > max(factor x q75, floor)."""
    return with_q75(daily).withColumn(
        "is_burst", F.col("cnt") > F.greatest(F.lit(factor) * F.col("q75"), F.lit(floor))
    )


def burst_days(daily: DataFrame) -> DataFrame:
    """Burst days only: product_id, day, cnt, q75."""
    return flag_burst_days(daily).filter("is_burst").select("product_id", "day", "cnt", "q75")


def is_spike(factor: float = 1.5):
    """Whether the trend chart marks a day: cnt > factor x q75, with no floor."""
    return F.col("cnt") > F.lit(factor) * F.col("q75")


def trend_spikes(daily: DataFrame, factor: float = 1.5) -> DataFrame:
    """The days that the trend chart marks."""
    return with_q75(daily).filter(is_spike(factor)).select("product_id", "day", "cnt", "q75")


def review_trend(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Daily cnt with its mean over this and up to rows-1 preceding active days."""
    return daily.select("product_id", "day", "cnt", rolling_mean(rows).alias("rolling_mean"))


def rolling_mean(rows: int = 7):
    return F.avg("cnt").over(_by_product().orderBy("day").rowsBetween(-(rows - 1), 0))


def burst_stats(daily: DataFrame) -> DataFrame:
    """Per product: days_with_reviews, burst_days and burst_ratio (4 places)."""
    return (
        flag_burst_days(daily)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("days_with_reviews"), F.count_if("is_burst").alias("burst_days"))
        .withColumn("burst_ratio", round_half_even(safe_ratio(F.col("burst_days"), F.col("days_with_reviews")), 4))
    )


def product_features(reviews: DataFrame) -> DataFrame:
    """The product feature table: volume, spread, velocity, bursts, gaps and rating mix.

    Two shuffles in all: reviews to (product, day), then the daily table to product.
    """
    return daily_features(daily_counts(reviews, with_sums=True))


def daily_features(daily: DataFrame) -> DataFrame:
    """The product feature table from daily rows with their sums.

    Standard deviations of counts and gaps come from exact integer sums.
    """
    w_order = _by_product().orderBy("day")
    flagged = (
        flag_burst_days(daily)
        .withColumn("gap", F.datediff("day", F.lag("day").over(w_order)).cast("long"))
    )
    agg = flagged.groupBy("product_id").agg(
        F.sum("cnt").alias("total_reviews"),
        F.sum(F.col("cnt") * F.col("cnt")).alias("_cnt_sq"),
        F.count(F.lit(1)).alias("days_with_reviews"),
        F.max("cnt").alias("daily_max"),
        F.min("day").alias("_first"),
        F.max("day").alias("_last"),
        F.count_if("is_burst").alias("burst_days"),
        F.count("gap").alias("_n_gap"),
        F.sum("gap").alias("_gap_sum"),
        F.sum(F.col("gap") * F.col("gap")).alias("_gap_sq"),
        F.sum("rating_sum").alias("_r_sum"),
        F.sum("rating_sq").alias("_r_sq"),
        F.sum("five_star").alias("_five"),
    )
    n = F.col("days_with_reviews")
    total = F.col("total_reviews")
    daily_mean = round_half_even(total / n, 4)
    daily_std = round_half_even(exact_std(total, F.col("_cnt_sq"), n, ddof=0), 4)
    r_mean = F.col("_r_sum") / total
    r_var = F.greatest(F.col("_r_sq") / total - r_mean * r_mean, F.lit(0.0))
    return (
        agg.withColumn("daily_mean", daily_mean)
        .withColumn("daily_std", daily_std)
        .withColumn("daily_cv", round_half_even(F.col("daily_std") / F.greatest(F.col("daily_mean"), F.lit(1e-6)), 4))
        .withColumn(
            "review_velocity",
            round_half_even(total / F.greatest(F.datediff("_last", "_first") + 1, F.lit(1)), 4),
        )
        .withColumn("burst_ratio", round_half_even(safe_ratio(F.col("burst_days"), n), 4))
        .withColumn(
            "inter_gap_mean",
            F.coalesce(round_half_even(F.col("_gap_sum") / F.col("_n_gap"), 4), F.lit(0.0)),
        )
        .withColumn(
            "inter_gap_std",
            F.coalesce(round_half_even(exact_std(F.col("_gap_sum"), F.col("_gap_sq"), F.col("_n_gap"), ddof=1), 4), F.lit(0.0)),
        )
        .withColumn("rating_std", round_half_even(F.sqrt(r_var), 4))
        .withColumn("five_star_pct", round_half_even(F.col("_five") / total, 4))
        .select(*FEATURE_COLUMNS)
    )


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Five rows per product: how many reviews rate exactly 1, 2, 3, 4 and 5 stars."""
    r = F.col("rating")
    counts = (
        reviews.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*[F.count_if(r == float(s)).alias(f"s{s}") for s in range(1, 6)])
    )
    return counts.select(
        "product_id",
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("stars"), F.col(f"s{s}").alias("n")) for s in range(1, 6)])
        ),
    )


def daily_count_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p75 and p95 of each product's daily counts, plus exact active days.

    ``percentile_approx`` keeps a bounded sketch per product, so this stays cheap on the
    whole history; with ``accuracy`` a the rank error is at most n / a.
    """
    q = F.percentile_approx("cnt", [0.5, 0.75, 0.95], accuracy)
    return (
        daily.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
        .select(
            "product_id",
            "days",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p75"),
            F.col("_q")[2].cast("double").alias("p95"),
        )
    )


def standard_scale(features: DataFrame, columns: list[str] = MODEL_FEATURES, key: str = "product_id") -> DataFrame:
    """Long table (key, feature, value) with value = (x - mean) / population std.

    Mean and std come from one global aggregate (a single row, broadcast to every task);
    a zero std divides by 1. NULL features count as 0.
    """
    filled = features.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    )
    joined = filled.crossJoin(F.broadcast(stats))
    scaled = [
        F.struct(
            F.lit(c).alias("feature"),
            ((F.col(c) - F.col(f"m_{c}")) / F.when(F.col(f"s_{c}") == 0, 1.0).otherwise(F.col(f"s_{c}"))).alias(
                "value"
            ),
        )
        for c in columns
    ]
    return joined.select(key, F.inline(F.array(*scaled)))


def scaler_stats(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> DataFrame:
    """Mean and population std per feature, one row per feature (the fitted scaler)."""
    filled = features.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    )
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(c).alias("feature"),
                        F.col(f"m_{c}").alias("mean"),
                        F.when(F.col(f"s_{c}") == 0, 1.0).otherwise(F.col(f"s_{c}")).alias("scale"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
