"""Card-fraud jobs over a data folder.

Each function takes a SparkSession and the folder holding ``card_txns``,
``score_requests`` and ``fraud_model`` and returns its result as a DataFrame.
Scoring with the stored model is a shuffle-free projection; deduplicating
replays is the only shuffle before any report.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shillscope.operators import metrics as mt
from shillscope.operators import drift
from shillscope.operators import state_space as ss
from shillscope.operators.attribution import row_permutations, sampled_shapley_batch
from shillscope.operators import transactions as tx
from shillscope.operators.card_history import card_history, fraud_cases
from shillscope.operators.reports import score_histogram
from shillscope.operators.sequence import decayed_state
from shillscope.operators.splits import group_splits
from shillscope.sources.csv_files import read_csv
from shillscope.sources.tables import new_workspace, read_table, stage_table, table_path

TXNS = "card_txns"
REQUESTS = "score_requests"
FRAUD_MODEL = "fraud_model"
SEQUENCE_MODEL = "sequence_model"


def stored_fraud_model(spark: SparkSession, data_dir: str) -> tx.LinearFraudModel:
    return tx.LinearFraudModel.load(spark, table_path(data_dir, FRAUD_MODEL))


def unique_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.drop_replays(read_table(spark, data_dir, TXNS))


def scored_txns(spark: SparkSession, data_dir: str, keep: list[str] | None = None, with_logit: bool = False) -> DataFrame:
    model = stored_fraud_model(spark, data_dir)
    return tx.score_transactions(unique_txns(spark, data_dir), model, keep=keep, with_logit=with_logit)


def score_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, verdict, tier and risk percent for every transaction, stored as a table."""
    ws = new_workspace(spark, "score_card_txns")
    return stage_table(scored_txns(spark, data_dir), f"{ws}/scored_txns")


def score_uploaded_transactions(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Score the transactions of a headed CSV upload at ``path`` with the stored model of ``data_dir``.

    Columns are matched by name. Only txn_id is needed: a feature that the file can't supply
    is 0.0 before scaling, as is an empty or unreadable field, and Class is NULL without one.
    Rows that repeat a txn_id count once.
    """
    model, upload = stored_fraud_model(spark, data_dir), read_csv(spark, path)
    if "txn_id" not in upload.columns:
        raise ValueError(f"the upload at {path} has no column txn_id")
    types = {"txn_id": "long", "Time": "long", "Class": "int"}
    typed = upload.select([F.col(f"`{c}`").try_cast(types.get(c, "double")).alias(c) for c in upload.columns])
    if "Class" not in typed.columns:
        typed = typed.withColumn("Class", F.lit(None).cast("int"))
    scored = tx.score_transactions(tx.drop_replays(typed.filter("txn_id IS NOT NULL")), model)
    return scored.select("txn_id", "fraud_proba", "predicted_fraud", "Class")


def evaluate_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates at 0.5 and 0.15, with the exact ROC AUC, all from one count per score."""
    ws = new_workspace(spark, "evaluate_fraud_scores")
    counts = stage_table(mt.score_counts(scored_txns(spark, data_dir), "Class", "fraud_proba"), f"{ws}/score_counts")
    rates = mt.with_rates(mt.confusion_at(counts, [tx.EVAL_THRESHOLD, tx.SERVING_THRESHOLD]))
    return rates.crossJoin(F.broadcast(mt.roc_auc_of_counts(counts).select("roc_auc")))


def fraud_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per distinct fraud probability, plus the origin."""
    return mt.roc_curve(scored_txns(spark, data_dir), "Class", "fraud_proba")


def fraud_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of the stored model on labelled transactions."""
    scored = scored_txns(spark, data_dir, with_logit=True)
    return mt.log_loss(scored, "Class", "z").select(
        "n", F.when(F.col("n") > 0, F.col("log_loss")).alias("log_loss")
    )


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, flagged and safe counts and shares, mean probability among flagged."""
    s = scored_txns(spark, data_dir)
    flagged = F.col("predicted_fraud") == 1
    agg = s.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(flagged).alias("flagged"),
        F.avg(F.when(flagged, F.col("fraud_proba"))).alias("_mean"),
    )
    total = F.col("total")
    return agg.select(
        "total",
        "flagged",
        (total - F.col("flagged")).alias("safe"),
        F.coalesce(F.try_divide(F.col("flagged").cast("double"), total), F.lit(0.0)).alias("flagged_share"),
        F.coalesce(F.try_divide((total - F.col("flagged")).cast("double"), total), F.lit(0.0)).alias("safe_share"),
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("mean_proba_flagged"),
    )


def fraud_probability_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Fraud probabilities in 50 equal bins with the known frauds per bin."""
    s = scored_txns(spark, data_dir).withColumn("_fraud", (F.col("Class") == 1).cast("int"))
    b = F.least(F.floor(F.col("fraud_proba") * bins) + 1, F.lit(bins)).cast("int")
    counts = s.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_fraud"), F.lit(0)).alias("n_fraud")
    )
    grid = score_histogram(s.limit(0).select(F.lit(0.0).alias("fraud_proba")), 0.0, 1.0, bins, None, col="fraud_proba")
    return grid.drop("n").join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") - 1) / F.lit(float(bins)),
        F.col("bin") / F.lit(float(bins)),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
    ).toDF("bin", "lo", "hi", "n", "n_fraud")


def transaction_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed minutes, dollar amount and FRAUD/SAFE verdict per transaction."""
    s = scored_txns(spark, data_dir, keep=["Time", "Amount"])
    return s.select(
        "txn_id",
        F.concat(F.floor(F.col("Time") / 60).cast("long").cast("string"), F.lit(" min")).alias("time_display"),
        F.when(F.col("Amount").isNull(), F.lit("N/A"))
        .otherwise(F.concat(F.lit("$ "), F.format_number(F.rint("Amount"), 0)))
        .alias("amount_display"),
        F.when(F.col("predicted_fraud") == 1, "FRAUD").otherwise("SAFE").alias("fraud_label"),
    )


def latest_scored_transactions(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n most recently received transactions with their scores (top-n, no full sort)."""
    s = scored_txns(spark, data_dir, keep=["Time", "Amount", "received_at"])
    order = [F.desc("received_at"), F.desc("txn_id")]
    top = s.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "txn_id",
        "Time",
        "Amount",
        "fraud_proba",
        "predicted_fraud",
        "Class",
    )


def daily_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: transactions, flagged count and share, mean probability, known frauds."""
    s = scored_txns(spark, data_dir, keep=["Time"])
    return (
        s.groupBy(F.floor(F.col("Time") / tx.SECONDS_PER_DAY).cast("long").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(F.col("predicted_fraud") == 1).alias("flagged"),
            F.avg("fraud_proba").alias("mean_proba"),
            F.count_if(F.col("Class") == 1).alias("labelled_frauds"),
        )
        .withColumn("flagged_share", F.col("flagged") / F.col("transactions"))
        .select("day", "transactions", "flagged", "flagged_share", "mean_proba", "labelled_frauds")
    )


def card_fraud_cases(spark: SparkSession, data_dir: str, gap: int = tx.SECONDS_PER_DAY) -> DataFrame:
    """Flagged transactions of each card as cases, stored as a table: one spree is one case.

    A case goes on while at most ``gap`` seconds lie between two flagged transactions.
    """
    ws = new_workspace(spark, "card_fraud_cases")
    scored = scored_txns(spark, data_dir, keep=["card_id", "Time", "Amount"])
    return stage_table(fraud_cases(scored.filter("predicted_fraud = 1"), gap), f"{ws}/cases")


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity and spending habits of the card at the moment of each transaction, stored as a table."""
    ws = new_workspace(spark, "card_history_features")
    txns = unique_txns(spark, data_dir).select("txn_id", "card_id", "Time", "Amount")
    return stage_table(card_history(stage_table(txns, f"{ws}/txns")), f"{ws}/history_features")


#: Days whose transactions later days are compared with, and the columns compared.
REFERENCE_DAYS = 7
DRIFT_FEATURES = [*[f"V{i}" for i in range(1, 29)], "Amount", "ip_risk", "merchant_risk"]


def fraud_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every feature on every day after the first week, against that week.

    Without transactions in the first week there is nothing to compare with, and no rows.
    """
    ws = new_workspace(spark, "fraud_feature_drift")
    day = F.floor(F.col("Time") / tx.SECONDS_PER_DAY).alias("day")
    txns = stage_table(unique_txns(spark, data_dir).select(day, *DRIFT_FEATURES), f"{ws}/txns")
    first = F.col("day") < REFERENCE_DAYS
    edges = stage_table(drift.bin_edges(txns.filter(first), DRIFT_FEATURES), f"{ws}/bin_edges")
    counts = stage_table(drift.binned_counts(txns, DRIFT_FEATURES, edges), f"{ws}/binned_counts")
    return drift.stability_index(counts.filter(~first), counts.filter(first))


def _attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = stored_fraud_model(spark, data_dir)
    return tx.linear_attribution_array(unique_txns(spark, data_dir), model)


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction and feature: coef x (scaled value - mean scaled value), in log-odds."""
    return _attributions(spark, data_dir).select("txn_id", F.inline("attributions")).drop("position")


def global_feature_importance(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The k features with the largest mean |attribution| over all transactions."""
    long = _attributions(spark, data_dir).select(F.inline("attributions"))
    imp = long.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("importance"))
    order = [F.desc("importance"), F.asc("feature")]
    top = imp.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "importance")


def top_feature_contributions(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Each transaction's k largest |attribution| features, picked inside the row (no shuffle)."""
    arr = _attributions(spark, data_dir)
    keyed = F.transform(
        "attributions",
        lambda a: F.struct(
            (-F.abs(a["attribution"])).alias("k1"),
            a["position"].alias("k2"),
            a["feature"].alias("feature"),
            a["attribution"].alias("attribution"),
        ),
    )
    top = F.slice(F.sort_array(keyed), 1, k)
    out = arr.select("txn_id", F.posexplode(top).alias("_i", "_a"))
    a = F.col("_a.attribution")
    return out.select(
        "txn_id",
        (F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_a.feature").alias("feature"),
        a.alias("attribution"),
        F.when(a > 0, "fraud").when(a < 0, "safe").otherwise("none").alias("direction"),
    )


def approx_fraud_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC from scores cut at approximate quantiles: two light passes over label and score."""
    ws = new_workspace(spark, "approx_fraud_auc")
    labelled = scored_txns(spark, data_dir).filter(F.col("Class").isNotNull()).select("Class", "fraud_proba")
    auc = mt.approx_roc_auc(stage_table(labelled, f"{ws}/labelled_scores"), "Class", "fraud_proba")
    return auc.withColumnRenamed("roc_auc", "roc_auc_approx")


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model feature table of deduplicated transactions (batch Amount statistics)."""
    return tx.transaction_features(unique_txns(spark, data_dir).drop("card_id", "received_at"))


SPLIT_FRACTIONS = [("test", 0.2), ("validation", 0.1)]


def stratified_txn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-preserving 70/10/20 train / validation / test split of labelled transactions."""
    labelled = unique_txns(spark, data_dir).filter(F.col("Class").isNotNull()).select("txn_id", "Class")
    splits = group_splits(labelled, "Class", "txn_id", SPLIT_FRACTIONS, "train")
    return labelled.join(splits, "txn_id").select("txn_id", F.col("Class").cast("int"), "split")


def quarantined_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests failing validation (missing amount, bad HH:MM:SS time), with the reason."""
    req = tx.drop_replays(read_table(spark, data_dir, REQUESTS), "request_id")
    reason = tx.request_rejection(F.col("amount"), F.col("txn_time"))
    return req.select("request_id", reason.alias("reason"), "submitted_at").filter(F.col("reason").isNotNull())


def card_decayed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card, the decayed running sum of amounts (decay 0.5) in (Time, txn_id) order."""
    txns = unique_txns(spark, data_dir).select("txn_id", "card_id", "Time", "Amount")
    out = decayed_state(txns, "card_id", ["Time", "txn_id"], F.col("Amount"), decay=0.5, readout=1.0)
    return out.select("txn_id", "card_id", "state")


# Background rows and sampled feature orders per transaction for model-agnostic attributions.
BACKGROUND_ROWS = 32
ATTRIBUTION_ORDERS = 8


def agnostic_attributions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Sampled Shapley values of the stored model's fraud probability for every transaction.

    The model is treated as a black box on its feature values. The background is the
    ``BACKGROUND_ROWS`` transactions with the smallest seeded key hash (a fixed-size,
    reproducible sample); each transaction averages ``ATTRIBUTION_ORDERS`` feature orders
    seeded by its key, evaluated for a whole Arrow batch at once.
    """
    model = stored_fraud_model(spark, data_dir)
    txns = unique_txns(spark, data_dir)
    values = model.feature_values(txns)
    rows = txns.select("txn_id", F.array(*[values[f] for f in model.features]).alias("_x"))
    background = np.array(
        [r._x for r in rows.orderBy(F.xxhash64(F.lit(seed), "txn_id"), "txn_id").limit(BACKGROUND_ROWS).collect()]
    )
    # Thousands of evaluations a row: one product each, without scaling the values every time.
    weights, intercept = model.unscaled_weights()
    weights = np.array(weights)
    names = model.features
    d = len(names)

    def predict(m: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-(intercept + m @ weights)))

    def explain(batches):
        for pdf in batches:
            for start in range(0, len(pdf), 500):
                part = pdf.iloc[start : start + 500]
                x = np.vstack(part["_x"].to_numpy())
                keys = part["txn_id"].to_numpy()
                phi = sampled_shapley_batch(x, background, predict, row_permutations(keys, ATTRIBUTION_ORDERS, d, seed))
                yield pd.DataFrame(
                    {
                        "txn_id": np.repeat(keys, d),
                        "feature": np.tile(np.array(names, dtype=object), len(part)),
                        "attribution": phi.reshape(-1),
                    }
                )

    return rows.mapInPandas(explain, "txn_id bigint, feature string, attribution double")


def _network_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_id, Time, txn_id and ``x``, the stored linear model's scaled features in its order."""
    model, txns = stored_fraud_model(spark, data_dir), unique_txns(spark, data_dir)
    scaled = model.scaled_values(txns)
    return txns.select("card_id", "Time", "txn_id", F.array(*[scaled[f] for f in model.features]).alias("x"))


def stored_network(spark: SparkSession, data_dir: str) -> ss.Weights:
    path = table_path(data_dir, SEQUENCE_MODEL)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no stored network at {path}") from exc
    return ss.load_weights(stored)


def score_state_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every transaction on its own under the stored state-space network."""
    return ss.score_steps(_network_inputs(spark, data_dir), "txn_id", stored_network(spark, data_dir))


def state_space_card_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every card: the stored network run over all its transactions in order."""
    return ss.score_sequences(_network_inputs(spark, data_dir), "card_id", ["Time", "txn_id"], stored_network(spark, data_dir))
