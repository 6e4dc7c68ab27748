"""Jobs that fit models: the text classifier, the temporal anomaly forest, the whole
review job with fitting, and the fraud classifiers.

Fitted state is small and explicit (term tables, node tables, scaler rows, MLlib
models) and is written under a fresh workspace folder so a later job can score
with it. Training sets are staged to Parquet before iterative optimisers run.
"""

from __future__ import annotations

import logging
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from shillscope.functions.numeric import round_half_even
from shillscope.functions.text import heuristic_points
from shillscope.operators import anomaly as an
from shillscope.operators import attribution as at
from shillscope.operators import classifiers as cl
from shillscope.operators import fusion as fu
from shillscope.operators import metrics as mt
from shillscope.operators import temporal as tmp
from shillscope.operators import text_model as tm
from shillscope.operators import transactions as tx
from shillscope.operators.ordering import even_partitions
from shillscope.operators.splits import group_splits, split_rows
from shillscope.plans import reviews as rv
from shillscope.operators.card_history import card_history
from shillscope.plans.fraud import SPLIT_FRACTIONS, unique_txns
from shillscope.sources.tables import new_workspace, read_stored, stage_table

log = logging.getLogger(__name__)

MIN_LABELLED = 20
TEXT_TEST_SHARE = 0.2


# ---------------------------------------------------------------- text classifier


def stratified_review_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 class-preserving split of labelled corpus rows; copies of a text stay together."""
    labelled = rv.labelled_corpus(spark, data_dir).select("review_id", "is_fake", "text_clean")
    out = split_rows(labelled, "is_fake", "text_clean", [("test", TEXT_TEST_SHARE)], "train")
    return out.select("review_id", "is_fake", "split")


def fit_text_model(reviews: DataFrame, ws: str, seed: int = 42) -> DataFrame:
    """Fit the text classifier on ``reviews`` (clean rows with review_id) and store it.

    With at least 20 labelled rows: 80/20 split by class (copies of a text together),
    vocabulary and idf from the train rows, balanced L2 logistic regression (C = 1), and a
    holdout report. Otherwise: weak labels from the raw text on all rows, no holdout.
    Returns the stored model table (term, doc_freq, idf, coef, intercept).
    """
    labelled = reviews.filter(F.col("is_fake") >= 0).select("review_id", "text_clean", "review_text", "is_fake")
    labelled = stage_table(labelled, f"{ws}/labelled_texts")
    n_labelled = labelled.count()
    if n_labelled >= MIN_LABELLED:
        split = split_rows(labelled, "is_fake", "text_clean", [("test", TEXT_TEST_SHARE)], "train", seed)
        split = stage_table(split, f"{ws}/text_split")
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
    else:
        weak = (heuristic_points(F.col("review_text")) >= 3).cast("int")
        train = stage_table(reviews.select("review_id", "text_clean", weak.alias("is_fake")), f"{ws}/weak_texts")
        if train.select("is_fake").distinct().count() < 2:
            raise ValueError("weak labels give a single class; cannot fit the text classifier")
        test = None
    vocab = tm.ngram_vocabulary(train)
    n_docs = train.count()
    vocab = stage_table(vocab.withColumn("idf", tm.idf_column(F.lit(float(n_docs)), F.col("doc_freq"))), f"{ws}/vocab")
    vectors, indexed = cl.sparse_text_vectors(train, vocab, f"{ws}/train_vectors")
    model = cl.fit_balanced_logistic(vectors)
    coefs = [float(c) for c in model.coefficients.toArray()]
    coef_df = vectors.sparkSession.createDataFrame(list(enumerate(coefs)), "idx int, coef double")
    table = (
        indexed.join(coef_df, "idx")
        .select("term", "doc_freq", "idf", "coef", F.lit(float(model.intercept)).alias("intercept"))
    )
    table = stage_table(table, f"{ws}/text_model")
    if test is not None:
        preds = tm.add_text_logits(test.select("is_fake", "text_clean"), table).select(
            "is_fake",
            round_half_even(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))), 4).alias("fake_prob"),
            (F.col("z") > 0).cast("int").alias("pred"),
        )
        preds = stage_table(preds, f"{ws}/holdout_predictions")
        split.groupBy("split", "is_fake").count().write.mode("overwrite").parquet(f"{ws}/report_split_sizes")
        mt.confusion_matrix(preds, "is_fake", "pred").write.mode("overwrite").parquet(f"{ws}/report_confusion")
        mt.classification_report(preds, "is_fake", "pred").write.mode("overwrite").parquet(f"{ws}/report_classes")
        mt.roc_curve(preds, "is_fake", "fake_prob").write.mode("overwrite").parquet(f"{ws}/report_roc")
        auc = mt.roc_auc(preds, "is_fake", "fake_prob")
        auc.write.mode("overwrite").parquet(f"{ws}/report_auc")
        tm.top_terms(table, 25).write.mode("overwrite").parquet(f"{ws}/report_top_terms")
        log.info("text model holdout: %s", auc.first())
    return table


def fit_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the fake-review text model on the labelled corpus."""
    ws = new_workspace(spark, "fit_text_classifier")
    corpus = stage_table(rv.clean_corpus(spark, data_dir, ws=ws), f"{ws}/clean_corpus")
    return fit_text_model(corpus, ws)


# ---------------------------------------------------------------- temporal anomalies


def scaled_feature_table(features: DataFrame, scaler: DataFrame, columns: list[str] = tmp.MODEL_FEATURES) -> DataFrame:
    """product_id plus each feature as (x - mean) / scale, NULL as 0."""
    stats = {r.feature: (r.mean, r.scale) for r in scaler.collect()}
    return features.select(
        "product_id",
        *[
            ((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
            for c in columns
        ],
    )


def detect_anomalies(features: DataFrame, ws: str, seed: int = 42, contamination: float = 0.15) -> tuple[DataFrame, int]:
    """Fit the forest on scaled features, score every product, flag the lowest 15%.

    Stores the scaler, the node table and the cut-off. Returns (scores, tree count).
    """
    scaler = stage_table(tmp.scaler_stats(features), f"{ws}/anomaly_scaler")
    scaled = stage_table(scaled_feature_table(features, scaler), f"{ws}/scaled_features")
    nodes, trees, psi = an.fit_isolation_forest(scaled, "product_id", tmp.MODEL_FEATURES, seed)
    nodes = stage_table(nodes, f"{ws}/anomaly_forest")
    raw = stage_table(an.score_isolation_forest(scaled, nodes, "product_id", tmp.MODEL_FEATURES, psi), f"{ws}/raw_scores")
    cutoff = an.anomaly_cutoff(raw, contamination)
    spark = features.sparkSession
    spark.createDataFrame([(trees, psi, cutoff, seed)], "trees int, sample_size int, cutoff double, seed int").write.mode(
        "overwrite"
    ).parquet(f"{ws}/anomaly_model")
    scored = an.normalise_scores(raw, cutoff).select("product_id", "raw_score", "temporal_score", "is_anomaly")
    scored = stage_table(scored, f"{ws}/anomaly_scores")
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("is_anomaly").alias("a")).first()
    log.info("anomaly run: %s products, %s anomalies, %s trees", counts.n, counts.a, trees)
    return scored, trees


def detect_temporal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly scores and flags per product of the review feed."""
    ws = new_workspace(spark, "detect_temporal_anomalies")
    features = stage_table(rv.product_features(spark, data_dir), f"{ws}/product_features")
    return detect_anomalies(features, ws)[0]


def load_scaler(spark: SparkSession, path: str, names: list[str]) -> dict[str, tuple[float, float]]:
    """Stored mean and scale of each feature; one that is missing is an error."""
    scale = {r["feature"]: (r["mean"], r["scale"]) for r in read_stored(spark, path).collect()}
    if missing := [n for n in names if n not in scale]:
        raise ValueError(f"the scaler at {path} lacks {', '.join(missing)}")
    return scale


def score_with_stored_anomaly_model(spark: SparkSession, features: DataFrame, ws: str) -> DataFrame:
    """Anomaly scores of products under the forest, scaler and cut-off that ``detect_anomalies`` stored at ``ws``.

    raw_score and is_anomaly of a product don't depend on the others; temporal_score is scaled
    to the range of the products scored together.
    """
    model = read_stored(spark, f"{ws}/anomaly_model").first()
    nodes = read_stored(spark, f"{ws}/anomaly_forest")
    load_scaler(spark, f"{ws}/anomaly_scaler", tmp.MODEL_FEATURES)
    scaled = scaled_feature_table(features, read_stored(spark, f"{ws}/anomaly_scaler"))
    raw = an.score_isolation_forest(scaled, nodes, "product_id", tmp.MODEL_FEATURES, model["sample_size"])
    raw = stage_table(raw, f"{new_workspace(spark, 'stored_anomaly_scores')}/raw_scores")
    return an.normalise_scores(raw, model["cutoff"]).select("product_id", "raw_score", "temporal_score", "is_anomaly")


def fit_anomaly_model_until(spark: SparkSession, data_dir: str, until: str, ws: str) -> None:
    """Fit the anomaly model on the reviews crawled before ``until`` and store it at ``ws``."""
    known = rv.clean_feed(spark, data_dir, with_ids=False).filter(F.col("crawled_at") < F.lit(until).cast("timestamp_ntz"))
    features = stage_table(tmp.product_features(known), f"{ws}/product_features")
    if features.isEmpty():
        raise ValueError(f"no product has a review crawled before {until}")
    detect_anomalies(features, ws)


def score_products_with_stored_anomaly_model(spark: SparkSession, data_dir: str, until: str = "2024-07-01 00:00:00") -> DataFrame:
    """All products of the feed under the model fitted on what was crawled before ``until``."""
    ws = new_workspace(spark, "stored_anomaly_model")
    fit_anomaly_model_until(spark, data_dir, until, ws)
    features = stage_table(rv.product_features(spark, data_dir), f"{ws}/current_features")
    return stage_table(score_with_stored_anomaly_model(spark, features, ws), f"{ws}/current_scores")


def product_anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """All active days of the products that the anomaly forest flags, with burst and spike marks."""
    ws = new_workspace(spark, "product_anomaly_drilldown")
    daily = stage_table(tmp.daily_counts(rv.clean_feed(spark, data_dir, with_ids=False), with_sums=True), f"{ws}/daily_counts")
    features = stage_table(tmp.daily_features(daily), f"{ws}/product_features")
    scores = detect_anomalies(features, ws)[0]
    flagged = daily.join(scores.filter("is_anomaly = 1").select("product_id", "temporal_score"), "product_id")
    columns = ["product_id", "day", "temporal_score", "cnt", "rating_mean"]
    return tmp.flag_burst_days(flagged).select(*columns, tmp.rolling_mean().alias("rolling_mean"), "is_burst", tmp.is_spike().alias("is_spike"))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, anomalies, their share, raw score range and forest size of one run."""
    ws = new_workspace(spark, "anomaly_summary")
    features = stage_table(rv.product_features(spark, data_dir), f"{ws}/product_features")
    scores, trees = detect_anomalies(features, ws)
    return scores.agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("long").alias("anomalies"),
        F.min("raw_score").alias("_lo"),
        F.max("raw_score").alias("_hi"),
    ).select(
        "products",
        "anomalies",
        F.coalesce(round_half_even(F.lit(100.0) * F.col("anomalies") / F.col("products"), 1), F.lit(0.0)).alias(
            "anomaly_pct"
        ),
        round_half_even(F.col("_lo"), 4).alias("raw_min"),
        round_half_even(F.col("_hi"), 4).alias("raw_max"),
        F.lit(trees).cast("int").alias("n_trees"),
    )


def review_risk_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole review job with fitting: clean, fit and apply the text model, build features,
    fit the anomaly forest, fuse into hype scores; every stage is stored."""
    ws = new_workspace(spark, "review_risk_batch")
    clean = stage_table(rv.clean_feed(spark, data_dir, ws=ws), f"{ws}/clean_reviews")
    model = fit_text_model(clean, ws)
    scores = stage_table(tm.score_texts(clean, model), f"{ws}/review_scores")
    features = stage_table(tmp.product_features(clean), f"{ws}/product_features")
    anomalies, _ = detect_anomalies(features, ws)
    text = rv.text_scores_by_product(scores)
    return stage_table(fu.fuse_signals(text, anomalies, features), f"{ws}/product_scores")


# ---------------------------------------------------------------- fraud classifiers


def _fraud_feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("txn_id", "Class", "split", "label", "weight")]


def scaled_fraud_vectors(
    txns: DataFrame, stats: DataFrame, scale: dict[str, tuple[float, float]], names: list[str]
) -> DataFrame:
    """txn_id, label (NULL when unknown) and the scaled feature vector of transactions."""
    feats = tx.transaction_features(txns, stats=stats)
    scaled = feats.select(
        "txn_id",
        F.col("Class").cast("double").alias("label"),
        *[
            ((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(scale[c][0])) / F.lit(scale[c][1])).alias(c)
            for c in names
        ],
    )
    return cl.assemble(scaled, names).select("txn_id", "label", "features")


Preparation = tuple[list[str], dict[str, tuple[float, float]], DataFrame]


def store_preparation(train_rows: DataFrame, ws: str) -> Preparation:
    """Feature order, scaler and Amount statistics of the train rows, stored at ``ws``."""
    stats = stage_table(tx.amount_stats(train_rows), f"{ws}/amount_stats")
    features = tx.transaction_features(train_rows, stats=stats)
    names = _fraud_feature_names(features)
    filled = features.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    tmp.scaler_stats(filled, names).write.parquet(f"{ws}/scaler")
    train_rows.sparkSession.createDataFrame(list(enumerate(names)), "position int, feature string").write.parquet(f"{ws}/feature_order")
    return load_preparation(train_rows.sparkSession, ws)


def load_preparation(spark: SparkSession, ws: str) -> Preparation:
    names = [r["feature"] for r in read_stored(spark, f"{ws}/feature_order").orderBy("position").collect()]
    return names, load_scaler(spark, f"{ws}/scaler", names), read_stored(spark, f"{ws}/amount_stats")


def fraud_training_set(spark: SparkSession, data_dir: str, ws: str) -> tuple[DataFrame, list[str]]:
    """Split first, then derive features with train-only Amount statistics, scale with a
    train-fitted scaler (population std, constants divided by 1), assemble vectors and
    attach balanced weights. Stores split, scaler, Amount statistics and feature order."""
    txns = unique_txns(spark, data_dir).drop("card_id", "received_at")
    labelled = txns.filter(F.col("Class").isNotNull())
    splits = stage_table(group_splits(labelled.select("txn_id", "Class"), "Class", "txn_id", SPLIT_FRACTIONS, "train"), f"{ws}/split")
    train_rows = labelled.join(splits.filter(F.col("split") == "train").select("txn_id"), "txn_id")
    names, scale, stats = store_preparation(train_rows, ws)
    vectors = scaled_fraud_vectors(labelled, stats, scale, names).join(splits.select("txn_id", "split"), "txn_id")
    weighted = cl.balanced_weight_column(vectors, "label", counted=vectors.filter("split = 'train'"))
    return stage_table(weighted, f"{ws}/training_set"), names


def _quality(pred: DataFrame, model: str, split: str, ws: str) -> DataFrame:
    """n, exact ROC AUC (ties half) and class-1 F1 at 0.5 for one (model, split).

    The predictions are stored first, so the model scores each row once for all figures.
    """
    p = cl.positive_probability(pred).select("label", "proba", (F.col("proba") >= 0.5).cast("int").alias("pred"))
    p = stage_table(p, f"{ws}/predictions_{model}_{split}")
    auc = mt.roc_auc(p, "label", "proba")
    f1 = mt.binary_metrics(p, "label", "pred").select("f1")
    return auc.crossJoin(f1).select(
        F.lit(model).alias("model"),
        F.lit(split).alias("split"),
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        "roc_auc",
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def fit_fraud_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression (C = 1) on all labelled, standardised transactions."""
    ws = new_workspace(spark, "fit_fraud_logistic")
    txns = unique_txns(spark, data_dir).drop("card_id", "received_at")
    feats = tx.transaction_features(txns).filter(F.col("Class").isNotNull())  # Amount statistics cover all rows
    names = _fraud_feature_names(feats)
    filled = feats.select("txn_id", "Class", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    scaler = stage_table(tmp.scaler_stats(filled, names), f"{ws}/scaler")
    st = {r.feature: (r.mean, r.scale) for r in scaler.collect()}
    scaled = filled.select(
        F.col("Class").cast("double").alias("label"),
        *[((F.col(c) - F.lit(st[c][0])) / F.lit(st[c][1])).alias(c) for c in names],
    )
    data = stage_table(cl.assemble(scaled, names).select("label", "features"), f"{ws}/training_set")
    model = cl.fit_balanced_logistic(data, max_iter=5000, tol=1e-12)
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())] + [("(intercept)", float(model.intercept))]
    out = spark.createDataFrame(rows, "feature string, coef double")
    return stage_table(out, f"{ws}/coefficients")


def fit_fraud_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 500-tree balanced forest on the train split and score the test split."""
    ws = new_workspace(spark, "fit_fraud_forest")
    data, _ = fraud_training_set(spark, data_dir, ws)
    forest = cl.random_forest().fit(even_partitions(data.filter(F.col("split") == "train")))
    forest.write().overwrite().save(f"{ws}/forest")
    test = cl.positive_probability(forest.transform(data.filter(F.col("split") == "test")), "fraud_proba")
    return test.select("txn_id", F.col("label").cast("int").alias("Class"), "fraud_proba")


def store_forest(train_rows: DataFrame, ws: str, fits: int = 1) -> None:
    """Fit the balanced forest on labelled transactions and store it at ``ws`` with all that scoring needs.

    ``fits`` is how many forests are fitted at the same time, this one included.
    """
    names, scale, stats = store_preparation(train_rows, ws)
    vectors = scaled_fraud_vectors(train_rows, stats, scale, names)
    data = stage_table(cl.balanced_weight_column(vectors, "label"), f"{ws}/training_set")
    classes = stage_table(data.select("label").distinct(), f"{ws}/classes")
    if classes.isEmpty():
        raise ValueError("there are no labelled transactions to train on")
    if classes.count() > 1:
        cl.random_forest().fit(even_partitions(data, fits)).write().save(f"{ws}/forest")


def score_with_stored_forest(txns: DataFrame, ws: str) -> DataFrame:
    """Fraud probability and verdict of transactions under the forest stored at ``ws``; nothing is fitted.

    A forest trained on one class gives every transaction that class. A missing part is an error.
    """
    spark = txns.sparkSession
    names, scale, stats = load_preparation(spark, ws)
    classes = [r["label"] for r in read_stored(spark, f"{ws}/classes").collect()]
    vectors = scaled_fraud_vectors(txns, stats, scale, names)
    if len(classes) == 1:
        scored = vectors.withColumn("fraud_proba", F.lit(classes[0]))
    else:
        read_stored(spark, f"{ws}/forest/data")
        scored = cl.positive_probability(RandomForestClassificationModel.load(f"{ws}/forest").transform(vectors), "fraud_proba")
    flagged = (F.col("fraud_proba") >= tx.SERVING_THRESHOLD).cast("int")
    return scored.select("txn_id", "fraud_proba", flagged.alias("predicted_fraud"), F.col("label").cast("int").alias("Class"))


#: Seconds of event time whose transactions train the stored forest: ten days.
TRAINING_SECONDS = 10 * tx.SECONDS_PER_DAY


def score_later_txns_with_stored_forest(spark: SparkSession, data_dir: str, until: int = TRAINING_SECONDS) -> DataFrame:
    """Train the forest on labelled transactions before ``until``, store it, and score all later ones from the store."""
    ws = new_workspace(spark, "stored_forest")
    txns = unique_txns(spark, data_dir).drop("card_id", "received_at")
    store_forest(txns.filter((F.col("Time") < until) & F.col("Class").isNotNull()), ws)
    return stage_table(score_with_stored_forest(txns.filter(F.col("Time") >= until), ws), f"{ws}/scored_txns")


#: First test days of the backtest, and how many days each test lasts.
TEST_FROM = (8, 10, 12)
TEST_DAYS = 2
#: Labelled transactions up to which the backtest's forests are fitted side by side. A fit
#: holds about 4 KB for each of its rows, so with more of them one forest follows the other.
SIDE_BY_SIDE_ROWS = 1_000_000


def backtest_rows(rows: DataFrame, day: int) -> tuple[DataFrame, DataFrame]:
    """All transactions before ``day``, and those of the test that starts with it."""
    start, end = day * tx.SECONDS_PER_DAY, (day + TEST_DAYS) * tx.SECONDS_PER_DAY
    return rows.filter(F.col("Time") < start), rows.filter((F.col("Time") >= start) & (F.col("Time") < end))


def fraud_history_backtest(spark: SparkSession, data_dir: str, test_from: tuple[int, ...] = TEST_FROM) -> DataFrame:
    """Quality of the forest with card history, trained on all days before each test and tested on the next two.

    Card history covers all transactions; only labelled ones are trained on or tested. A test
    without training or test rows is left out. The many short passes of one fit leave cores
    idle, so the forests are fitted side by side, each on its share of the cores.
    """
    ws = new_workspace(spark, "fraud_history_backtest")
    txns = stage_table(unique_txns(spark, data_dir), f"{ws}/txns")
    history = card_history(txns).drop("card_id")
    rows = txns.filter(F.col("Class").isNotNull()).join(history, "txn_id").drop("card_id", "received_at")
    rows = stage_table(rows, f"{ws}/labelled_with_history")
    days = [day for day in test_from if not any(part.isEmpty() for part in backtest_rows(rows, day))]
    fits = len(days) if days and rows.count() <= SIDE_BY_SIDE_ROWS else 1
    store = partial(store_forest, fits=fits) if fits > 1 else store_forest

    def judge(day: int) -> tuple:
        train, test = backtest_rows(rows, day)
        store(train, f"{ws}/until_{day}")
        scored = stage_table(score_with_stored_forest(test, f"{ws}/until_{day}"), f"{ws}/scored_from_{day}")
        quality = mt.binary_metrics(scored, "Class", "predicted_fraud").first()
        auc = mt.roc_auc(scored, "Class", "fraud_proba").first()["roc_auc"]
        frauds, genuine = quality["tp"] + quality["fn"], quality["tn"] + quality["fp"]
        return day, train.count(), frauds + genuine, frauds, auc, quality["precision"], quality["recall"]

    with ThreadPool(fits) as pool:
        out = pool.map(inheritable_thread_target(spark)(judge), days, 1)
    columns = "test_from int, train_rows long, test_rows long, test_frauds long, roc_auc double, precision double, recall double"
    return spark.createDataFrame(out, columns)


def fit_fraud_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both boosted-tree presets: validation size, ROC AUC and F1 at 0.5."""
    ws = new_workspace(spark, "fit_fraud_boosted")
    data, _ = fraud_training_set(spark, data_dir, ws)
    train = even_partitions(data.filter(F.col("split") == "train"))
    val = data.filter(F.col("split") == "validation")
    out = None
    for preset in cl.BOOSTED_PRESETS:
        model = cl.boosted_trees(preset).fit(train)
        q = _quality(model.transform(val), preset, "validation", ws).select(F.col("model").alias("preset"), "n", "roc_auc", "f1")
        out = q if out is None else out.unionByName(q)
    return out


def fit_fraud_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neural classifier (64 and 32 hidden units), early-stopped on the validation split:
    validation size, log loss and ROC AUC."""
    ws = new_workspace(spark, "fit_fraud_mlp")
    data, names = fraud_training_set(spark, data_dir, ws)
    model, pred, _ = cl.fit_neural_early_stopped(
        data.filter(F.col("split") == "train"), data.filter(F.col("split") == "validation"), len(names)
    )
    model.write().overwrite().save(f"{ws}/network")
    loss = mt.probability_log_loss(pred, "label", "proba")
    auc = mt.roc_auc(pred, "label", "proba")
    return loss.crossJoin(auc).select("n", F.col("log_loss").alias("val_log_loss"), F.col("roc_auc").alias("val_roc_auc"))


def fit_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole training job: four models compared on validation; the forest is tested
    and stored with scaler, Amount statistics and feature order."""
    ws = new_workspace(spark, "fit_fraud_models")
    data, names = fraud_training_set(spark, data_dir, ws)
    train = even_partitions(data.filter(F.col("split") == "train"))
    val = data.filter(F.col("split") == "validation")
    test = data.filter(F.col("split") == "test")
    total_w = train.agg(F.sum("weight")).first()[0]
    logistic = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / float(total_w),
        standardization=False, maxIter=200,
    ).fit(train)
    forest = cl.random_forest().fit(train)
    boosted = cl.boosted_trees("depth6").fit(train)
    network = cl.fit_neural_early_stopped(train, val, len(names))[0]
    forest.write().overwrite().save(f"{ws}/forest")
    network.write().overwrite().save(f"{ws}/network")
    parts = [
        _quality(logistic.transform(val), "logistic", "validation", ws),
        _quality(forest.transform(val), "random_forest", "validation", ws),
        _quality(boosted.transform(val), "boosted_trees", "validation", ws),
        _quality(network.transform(val), "neural", "validation", ws),
        _quality(forest.transform(test), "random_forest", "test", ws),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return stage_table(out, f"{ws}/model_comparison")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent Shapley attributions of the deployed fraud forest for every transaction.

    The forest is fitted on the train split, stored, and read back as a node table that
    every task evaluates in NumPy.
    """
    ws = new_workspace(spark, "tree_attributions")
    data, names = fraud_training_set(spark, data_dir, ws)
    forest = cl.random_forest().fit(even_partitions(data.filter(F.col("split") == "train")))
    forest.write().overwrite().save(f"{ws}/forest")
    trees, base = at.forest_leaves(spark, f"{ws}/forest")
    log.info("forest base value %.6f", base)
    scale = {r.feature: (r.mean, r.scale) for r in spark.read.parquet(f"{ws}/scaler").collect()}
    stats = spark.read.parquet(f"{ws}/amount_stats")
    everyone = scaled_fraud_vectors(unique_txns(spark, data_dir).drop("card_id", "received_at"), stats, scale, names)
    return at.tree_attributions(everyone, "txn_id", names, trees)
