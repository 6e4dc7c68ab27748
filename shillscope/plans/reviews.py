"""Review-manipulation jobs over a data folder.

Each function takes a SparkSession and the folder holding the input tables
(``review_feed``, ``review_corpus``, ``text_model_terms``) and returns the job's
result as a DataFrame. Jobs that produce a stage table write it under a fresh
workspace folder (see ``shillscope.sources.tables``) and return the table read
back, so downstream work starts from a cut lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shillscope.functions.normalize import DEFAULT_DATE, parse_number
from shillscope.functions.numeric import round_half_even, sigmoid
from shillscope.functions.text import heuristic_points
from shillscope.operators import fusion as fu
from shillscope.operators import reports as rp
from shillscope.operators import temporal as tmp
from shillscope.operators import text_model as tm
from shillscope.operators.campaigns import campaign_days, campaign_report
from shillscope.operators.cleaning import clean_reviews, labeled_rows, normalize_header
from shillscope.operators.graph import connected_components
from shillscope.operators.metrics import classification_report, roc_auc
from shillscope.operators.ordering import number_staged_rows, spread_in_source_order, spread_small_scan
from shillscope.sources.csv_files import read_csv
from shillscope.sources.tables import SOURCE_FILE, SOURCE_ROW, export_csv, new_workspace, read_table, stage_table, table_path

log = logging.getLogger(__name__)

FEED = "review_feed"
CORPUS = "review_corpus"
TEXT_MODEL = "text_model_terms"


# ---------------------------------------------------------------- ingest


def clean_table(spark: SparkSession, data_dir: str, name: str, with_ids: bool = True, ws: str | None = None) -> DataFrame:
    """Clean review rows of one input table.

    With ids, the rows are cleaned once (spread over the cluster even when the input has
    few splits), staged under the workspace ``ws`` and numbered in stored order from
    the staged files, so the text work is never repeated.
    """
    if not with_ids:
        raw = spread_small_scan(read_table(spark, data_dir, name), spark.sparkContext.defaultParallelism)
        return clean_reviews(raw, with_ids=False)
    ws = ws or new_workspace(spark, f"clean_{name}")
    raw = spread_in_source_order(
        read_table(spark, data_dir, name, with_position=True), spark.sparkContext.defaultParallelism
    )
    return numbered_reviews(raw, f"{ws}/{name}_clean_unnumbered")


def numbered_reviews(raw: DataFrame, path: str) -> DataFrame:
    """Clean reviews with ids in stored order, from raw rows with position columns; stored at ``path`` without ids."""
    staged = stage_table(clean_reviews(raw, with_ids=False, keep_position=True), path)
    numbered = number_staged_rows(staged, "_pos")
    columns = [c for c in staged.columns if c not in (SOURCE_FILE, SOURCE_ROW)]
    return numbered.select(F.format_string("r%07d", F.col("_pos")).alias("review_id"), *columns)


def clean_feed(spark: SparkSession, data_dir: str, with_ids: bool = True, ws: str | None = None) -> DataFrame:
    return clean_table(spark, data_dir, FEED, with_ids, ws)


def clean_corpus(spark: SparkSession, data_dir: str, with_ids: bool = True, ws: str | None = None) -> DataFrame:
    return clean_table(spark, data_dir, CORPUS, with_ids, ws)


def review_summary_row(reviews: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Headline counts: reviews, distinct products, labelled and fake rows, mean fake_prob."""
    counts = reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(F.col("is_fake") >= 0).alias("labelled"),
        F.count_if(F.col("is_fake") == 1).alias("fake_reviews"),
    )
    if scores is None:
        return counts.withColumn("mean_fake_prob", F.lit(None).cast("double"))
    mean = scores.agg(F.avg("fake_prob").alias("mean_fake_prob"))
    return counts.crossJoin(mean)


def ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw review export into the standard review table and store it."""
    ws = new_workspace(spark, "ingest_review_feed")
    clean = stage_table(clean_feed(spark, data_dir, ws=ws), f"{ws}/clean_reviews")
    summary = review_summary_row(clean).first()
    log.info("clean reviews: %s rows, %s products, %s labelled", summary.reviews, summary.products, summary.labelled)
    return clean


def ingest_review_exports(spark: SparkSession, path: str) -> DataFrame:
    """Clean review exports delivered as headed CSV files at ``path``, in UTF-8 or Latin-1, and store them.

    CSV has no types, so everything is read as text but the review time, which is a number of
    seconds where its column is ``unixReviewTime``. Ids number the kept rows without a gap.
    """
    ws = new_workspace(spark, "ingest_review_exports")
    raw = read_csv(spark, path)
    typed = {c: F.col(f"`{c}`").try_cast("long") for c in raw.columns if normalize_header(c) == "unixreviewtime"}
    placed = raw.withColumns(typed | {SOURCE_FILE: F.lit(""), SOURCE_ROW: F.monotonically_increasing_id()})
    return stage_table(numbered_reviews(placed, f"{ws}/clean_unnumbered"), f"{ws}/clean_reviews")


def ingest_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled fake-review corpus into the standard review table and store it."""
    ws = new_workspace(spark, "ingest_review_corpus")
    return stage_table(clean_corpus(spark, data_dir, ws=ws), f"{ws}/clean_corpus")


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, products, labelled and fake rows of the clean feed, and mean fake_prob."""
    clean = clean_feed(spark, data_dir).cache()
    scores = tm.score_texts(clean, tm.load_text_model(spark, table_path(data_dir, TEXT_MODEL)))
    return review_summary_row(clean, scores)


def approx_review_summary(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count with HyperLogLog++ distinct products and reviewers (rsd 1%)."""
    clean = clean_feed(spark, data_dir, with_ids=False)
    return clean.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("product_id", rsd).alias("products_approx"),
        F.approx_count_distinct("reviewer_id", rsd).alias("reviewers_approx"),
    )


def review_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data issues of the raw export: short texts, missing ratings, a single product."""
    raw = read_table(spark, data_dir, FEED)
    rating = parse_number(F.col("overall"))
    stats = raw.agg(
        F.avg(F.length(F.coalesce(F.col("reviewText"), F.lit("")))).alias("mean_len"),
        F.count_if(rating.isNull() | F.isnan(rating)).alias("null_ratings"),
        F.count_distinct("asin").alias("products"),
    )
    issues = F.array(
        F.when(
            F.col("mean_len") < 10,
            F.struct(F.lit("short_texts").alias("issue"), F.lit("Average review text is very short").alias("detail")),
        ),
        F.when(
            F.col("null_ratings") > 0,
            F.struct(
                F.lit("null_ratings").alias("issue"),
                F.format_string("%d null ratings", F.col("null_ratings")).alias("detail"),
            ),
        ),
        F.when(
            F.col("products") < 2,
            F.struct(F.lit("single_product").alias("issue"), F.lit("Only one product found").alias("detail")),
        ),
    )
    return stats.select(F.inline(F.array_compact(issues)))


def heuristic_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak fake/genuine labels from the raw review text (shouting, '!!', very short)."""
    clean = clean_feed(spark, data_dir)
    pts = heuristic_points(F.col("review_text"))
    return clean.select("review_id", pts.alias("points")).withColumn(
        "weak_label", (F.col("points") >= 3).cast("int")
    )


# ---------------------------------------------------------------- temporal


def product_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review count and mean rating per product."""
    return tmp.daily_counts(clean_feed(spark, data_dir, with_ids=False))


def burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with cnt > max(2 x q75, 3) of the product's active days."""
    return tmp.burst_days(tmp.daily_counts(clean_feed(spark, data_dir, with_ids=False)))


def burstiest_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k products with the most burst days (then highest burst ratio, then id)."""
    stats = tmp.burst_stats(tmp.daily_counts(clean_feed(spark, data_dir, with_ids=False)))
    order = [F.desc("burst_days"), F.desc("burst_ratio"), F.asc("product_id")]
    top = stats.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "burst_days",
        "days_with_reviews",
        "burst_ratio",
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tmp.product_features(clean_feed(spark, data_dir, with_ids=False))


def build_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-product feature table, stored for the anomaly and fusion jobs."""
    ws = new_workspace(spark, "build_product_features")
    return stage_table(product_features(spark, data_dir), f"{ws}/product_features")


def product_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and its mean over the last 7 active days, per product."""
    return tmp.review_trend(tmp.daily_counts(clean_feed(spark, data_dir, with_ids=False)))


def trend_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days with cnt > 1.5 x the product's q75."""
    return tmp.trend_spikes(tmp.daily_counts(clean_feed(spark, data_dir, with_ids=False)))


def product_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of exactly 1..5 star reviews per product, zero-filled."""
    return tmp.rating_distribution(clean_feed(spark, data_dir, with_ids=False))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p75 / p95 of each product's daily counts."""
    return tmp.daily_count_quantiles(tmp.daily_counts(clean_feed(spark, data_dir, with_ids=False)))


def standard_scale_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve model features per product, standardised over all products (long form)."""
    return tmp.standard_scale(product_features(spark, data_dir))


# ---------------------------------------------------------------- text model


def stored_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tm.load_text_model(spark, table_path(data_dir, TEXT_MODEL))


def review_scores(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    clean = clean if clean is not None else clean_feed(spark, data_dir)
    return tm.score_texts(clean, stored_text_model(spark, data_dir))


def score_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fake probability of every clean review under the stored model, stored as a table."""
    ws = new_workspace(spark, "score_review_texts")
    return stage_table(review_scores(spark, data_dir), f"{ws}/review_scores")


def product_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fake probability per product and the number of scored reviews."""
    clean = clean_feed(spark, data_dir, with_ids=False)
    return text_scores_by_product(tm.score_texts(clean, stored_text_model(spark, data_dir), ["product_id"]))


def text_scores_by_product(scores: DataFrame) -> DataFrame:
    return (
        scores.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.avg("fake_prob").alias("text_score"), F.count(F.lit(1)).alias("n_scored"))
    )


def reviews_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews with their fake probability."""
    columns = ["review_id", "product_id", "reviewer_id", "rating", "date", "is_fake"]
    return tm.score_texts(clean_feed(spark, data_dir), stored_text_model(spark, data_dir), columns)


def suspicious_reviews_top50(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Per product, its k reviews most likely to be fake.

    ``row_number() <= k`` over a product window lets Spark insert a partial
    per-product top-k before the shuffle, so a product with a huge share of the
    reviews sends at most k rows per task.
    """
    clean = clean_feed(spark, data_dir).filter(F.col("product_id").isNotNull())
    scored = tm.add_fake_prob(clean, stored_text_model(spark, data_dir))
    w = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("fake_prob"), F.asc("review_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "product_id",
            F.col("rank").cast("int").alias("rank"),
            "review_id",
            "review_text",
            "rating",
            "date",
            "fake_prob",
            "is_fake",
            "reviewer_id",
        )
    )


def top_text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's 25 strongest fake and 25 strongest genuine terms."""
    return tm.top_terms(stored_text_model(spark, data_dir))


def labelled_corpus(spark: SparkSession, data_dir: str, with_ids: bool = True) -> DataFrame:
    return labeled_rows(clean_corpus(spark, data_dir, with_ids=with_ids))


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram vocabulary of the labelled corpus (doc_freq >= 2, top 10,000)."""
    return tm.ngram_vocabulary(labelled_corpus(spark, data_dir, with_ids=False))


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long TF-IDF table of every labelled corpus text over the corpus vocabulary."""
    texts = labelled_corpus(spark, data_dir).cache()
    return tm.tfidf_weights(texts, tm.ngram_vocabulary(texts))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights N / (k x n) for the labelled corpus."""
    return tm.class_weights(labelled_corpus(spark, data_dir, with_ids=False))


def corpus_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled corpus rows with z, rounded fake_prob and the z > 0 verdict."""
    texts = labelled_corpus(spark, data_dir).select("review_id", "is_fake", "text_clean")
    return tm.add_text_logits(texts, stored_text_model(spark, data_dir)).select(
        "review_id",
        "is_fake",
        "z",
        round_half_even(sigmoid(F.col("z")), 4).alias("fake_prob"),
        (F.col("z") > 0).cast("int").alias("pred"),
    )


def text_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stored model on the corpus."""
    return classification_report(corpus_predictions(spark, data_dir), "is_fake", "pred")


def text_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC (ties half) of the stored model's fake_prob on the corpus."""
    return roc_auc(corpus_predictions(spark, data_dir), "is_fake", "fake_prob")



# ---------------------------------------------------------------- fusion and reports


def score_products_with_stored_model(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """Product scores and product features: clean, score texts with the stored model and fuse, staging each table.

    Anomaly scores are the reproducible stand-in of ``fusion.standin_anomaly_scores``;
    ``review_risk_batch`` fits a forest instead. Writes under a fresh workspace:
    clean_reviews, review_scores, product_features and product_scores.
    """
    model = stored_text_model(spark, data_dir)
    ws = new_workspace(spark, job)
    clean = stage_table(clean_feed(spark, data_dir, ws=ws), f"{ws}/clean_reviews")
    scores = stage_table(tm.score_texts(clean, model), f"{ws}/review_scores")
    features = stage_table(tmp.product_features(clean), f"{ws}/product_features")
    text = text_scores_by_product(scores)
    anomaly = fu.standin_anomaly_scores(text.select("product_id"))
    product_scores = stage_table(fu.fuse_signals(text, anomaly, features), f"{ws}/product_scores")
    levels = rp.risk_distribution(product_scores).collect()
    log.info("products per risk level: %s", {r.risk_level: r.n for r in levels})
    return product_scores, features


def fuse_hype_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 hype score and risk level per product from the four signals."""
    return score_products_with_stored_model(spark, data_dir, "fuse_hype_scores")[0]


def review_scoring_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-run cleaning, scoring, features and fusion on the current feed, with no fitting."""
    return score_products_with_stored_model(spark, data_dir, "review_scoring_with_stored_models")[0]


#: From when on reviews count as new in the alert list of changed risk levels.
CHANGES_SINCE = "2024-07-01 00:00:00"


def risk_level_changes(spark: SparkSession, data_dir: str, since: str = CHANGES_SINCE) -> DataFrame:
    """Products whose risk level has changed since an earlier time, or that are new since.

    The crawl time decides what was known then. Reviews are cleaned and scored once and summed
    up by product, day and whether they are new; both states are then worked out from those sums.
    """
    ws = new_workspace(spark, "risk_level_changes")
    clean = clean_feed(spark, data_dir, with_ids=False).withColumn("is_new", F.col("crawled_at") >= F.lit(since).cast("timestamp_ntz"))
    scored = tm.add_fake_prob(clean, stored_text_model(spark, data_dir))
    sums = stage_table(tmp.daily_counts(scored, with_sums=True, by=["is_new"], sums=["fake_prob"]), f"{ws}/daily_sums")

    def levels(rows: DataFrame, when: str) -> DataFrame:
        daily = rows.groupBy("product_id", "day").agg(*[F.sum(c).alias(c) for c in tmp.DAILY_SUMS])
        text = rows.groupBy("product_id").agg((F.sum("fake_prob") / F.sum("cnt")).alias("text_score"))
        scores = fu.fuse_signals(text, fu.standin_anomaly_scores(text), tmp.daily_features(daily))
        return scores.select("product_id", F.col("risk_level").alias(f"level_{when}"), F.col("hype_score").alias(f"score_{when}"))

    # Sums over the same reviews can differ in their last digits, so products without new ones are left out first.
    new = sums.filter("is_new").groupBy("product_id").agg(F.sum("cnt").alias("new_reviews"))
    both = new.join(levels(sums, "now"), "product_id").join(levels(sums.filter("NOT is_new"), "before"), "product_id", "left")
    changed = both.filter("score_before IS NULL OR NOT level_before <=> level_now")
    return changed.select("product_id", "level_before", "level_now", "score_before", "score_now", "new_reviews")


#: Texts of up to this many words coincide by chance.
CHANCE_WORDS = 5


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts that post the same cleaned texts, directly or through other accounts.

    All accounts that posted a text are linked to the first of them, so a text that a million
    accounts posted brings a million links and no pairs. ring_id is the ring's smallest account.
    """
    ws = new_workspace(spark, "reviewer_rings")
    clean = clean_feed(spark, data_dir, with_ids=False).filter("reviewer_id IS NOT NULL")
    long = clean.filter(F.size(F.split("text_clean", " ")) > CHANCE_WORDS)
    posts = long.groupBy(F.md5("text_clean").alias("text"), "reviewer_id").agg(F.count(F.lit(1)).alias("n"))
    posts = stage_table(posts, f"{ws}/posts")
    common = posts.groupBy("text").agg(F.min("reviewer_id").alias("first"), F.count(F.lit(1)).alias("accounts"))
    shared = stage_table(posts.join(common.filter("accounts > 1"), "text"), f"{ws}/shared_posts")
    rings = connected_components(shared.select("reviewer_id", "first"))
    own = shared.groupBy("reviewer_id").agg(F.sum("n").alias("shared_reviews"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    found = rings.join(sizes, "component").join(own, F.col("node") == F.col("reviewer_id"))
    return found.select("reviewer_id", F.col("component").alias("ring_id"), "ring_size", "shared_reviews")


def review_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected campaigns, stored as a table: runs of burst days of a product, with the accounts that took part.

    Reviews without a known date share one day, which is never part of a campaign.
    """
    ws = new_workspace(spark, "review_campaigns")
    scored = tm.add_fake_prob(clean_feed(spark, data_dir, with_ids=False), stored_text_model(spark, data_dir))
    text = F.when(F.size(F.split("text_clean", " ")) > CHANCE_WORDS, F.md5("text_clean")).alias("text")
    columns = ["product_id", "reviewer_id", "rating", "date", "fake_prob", F.to_date("date").alias("day"), text]
    reviews = stage_table(scored.select(columns), f"{ws}/scored_reviews")
    bursts = tmp.burst_days(tmp.daily_counts(reviews)).filter(F.col("day") != DEFAULT_DATE.date())
    days = stage_table(campaign_days(bursts), f"{ws}/campaign_days")
    return stage_table(campaign_report(reviews, days, lambda df, name: stage_table(df, f"{ws}/{name}")), f"{ws}/campaigns")


#: Fake probability from which a review without a moderator's verdict counts as fake.
FAKE_FROM = 0.5


def trusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's mean rating with and without its fake reviews, stored as a table.

    A moderator's verdict outranks the text model.
    """
    ws = new_workspace(spark, "trusted_product_ratings")
    clean = clean_feed(spark, data_dir, with_ids=False).filter("product_id IS NOT NULL")
    scored = tm.score_texts(clean, stored_text_model(spark, data_dir), ["product_id", "rating", "is_fake"])
    trusted = (F.col("is_fake") == 0) | ((F.col("is_fake") == -1) & (F.col("fake_prob") < FAKE_FROM))
    ratings = scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(trusted).alias("trusted_reviews"),
        F.avg("rating").alias("rating_shown"),
        F.avg(F.when(trusted, F.col("rating"))).alias("rating_trusted"),
    )
    return stage_table(ratings, f"{ws}/ratings")


def top_hype_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest hype score."""
    return rp.top_products(fuse_hype_scores(spark, data_dir))


def ranked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ranked by hype score, also exported as a headed CSV."""
    ranked = rp.ranked_products(fuse_hype_scores(spark, data_dir))
    ws = new_workspace(spark, "ranked_products")
    staged = stage_table(ranked, f"{ws}/ranked_products")
    export_csv(staged.orderBy("rank"), f"{ws}/product_stats_csv")
    return staged


def filter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard for all levels and scores 0..100, also offered as CSV."""
    board = rp.filter_leaderboard(fuse_hype_scores(spark, data_dir))
    ws = new_workspace(spark, "filter_leaderboard")
    staged = stage_table(board, f"{ws}/leaderboard")
    export_csv(staged.orderBy("position"), f"{ws}/leaderboard_csv")
    return staged


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.risk_distribution(fuse_hype_scores(spark, data_dir))


def hype_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.score_histogram(fuse_hype_scores(spark, data_dir))


def risk_level_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.score_box_stats(fuse_hype_scores(spark, data_dir))


def product_signal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.signal_breakdown(fuse_hype_scores(spark, data_dir))


def product_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.explain_products(fuse_hype_scores(spark, data_dir))


def anomaly_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means of flagged versus other products, with their ratio."""
    scores, features = score_products_with_stored_model(spark, data_dir, "anomaly_feature_contrast")
    return rp.anomaly_feature_contrast(features, scores)
