"""Review campaigns: runs of consecutive burst days of a product, and who took part."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def campaign_days(bursts: DataFrame) -> DataFrame:
    """product_id, day, first_day and last_day: each burst day with its run of consecutive days."""
    product = Window.partitionBy("product_id")
    run = F.date_sub("day", F.row_number().over(product.orderBy("day")))
    same = Window.partitionBy("product_id", "run")
    runs = bursts.select("product_id", "day", run.alias("run"))
    return runs.select("product_id", "day", F.min("day").over(same).alias("first_day"), F.max("day").over(same).alias("last_day"))


def campaign_report(reviews: DataFrame, days: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per campaign with its reviews, accounts, ratings, text scores and copied texts.

    ``reviews`` has product_id, day, reviewer_id, rating, fake_prob and ``text``, a key of the
    text that is NULL where equal texts say nothing. ``store`` stores a table under a name and
    reads it back. Reviews are summed up by account and by text before those are
    looked up, so an account or text with very many reviews is one row in each campaign.
    """
    campaign = ["product_id", "first_day", "last_day"]
    taken = reviews.join(days, ["product_id", "day"])
    parts = store(
        taken.groupBy(*campaign, "reviewer_id", "text").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") == 5.0).alias("five"), F.sum("fake_prob").alias("fake")
        ),
        "campaign_parts",
    )
    accounts = parts.groupBy(*campaign, "reviewer_id").agg(*[F.sum(c).alias(c) for c in ("n", "five", "fake")])
    several = F.min("product_id") != F.max("product_id")
    repeated = parts.filter("reviewer_id IS NOT NULL").groupBy("reviewer_id").agg(several.alias("repeated")).filter("repeated")
    whole = accounts.join(repeated, "reviewer_id", "left").groupBy(*campaign).agg(
        F.sum("n").alias("reviews"),
        F.count("reviewer_id").alias("reviewers"),
        F.count_if("repeated").alias("repeat_reviewers"),
        (F.sum("five") / F.sum("n")).alias("five_star_share"),
        (F.sum("fake") / F.sum("n")).alias("mean_fake_prob"),
    )
    posted = reviews.filter("text IS NOT NULL AND reviewer_id IS NOT NULL").groupBy("text")
    shared = posted.agg((F.min("reviewer_id") != F.max("reviewer_id")).alias("shared")).filter("shared")
    texts = parts.filter("text IS NOT NULL").groupBy("product_id", "first_day", "text").agg(F.sum("n").alias("n"))
    copied = texts.join(shared, "text", "left_semi").groupBy("product_id", "first_day").agg(F.sum("n").alias("copied"))
    return whole.join(copied, ["product_id", "first_day"], "left").select(*whole.columns, F.coalesce("copied", F.lit(0)).alias("copied_reviews"))
