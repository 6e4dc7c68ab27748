"""Card-transaction features and scoring with a stored linear fraud model.

Scoring is a pure projection: the model (one row per feature, bounded by the
feature count) is read once on the driver and compiled into a single column
expression, so a row scores the same alone or in any batch and no shuffle is
needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.functions.numeric import TWO_POW_32, key_hash, sigmoid

SECONDS_PER_DAY = 86400
SERVING_THRESHOLD = 0.15
EVAL_THRESHOLD = 0.5
HIGH_TIER = 0.20
DERIVED = ["amount_scaled", "time_mod_day", "ip_risk_dummy", "device_flag_dummy", "merchant_risk_dummy"]
NOT_FEATURES = {"txn_id", "card_id", "Class", "received_at"}


def drop_replays(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per key; replays are identical copies, so any one survives."""
    return df.dropDuplicates([key])


def time_of_day(df: DataFrame, time: str = "Time") -> Column:
    """(Time mod 86400) / 86400 with a non-negative remainder; 0.0 when ``df`` has no such column."""
    if time not in df.columns:
        return F.lit(0.0)
    return F.pmod(F.col(time).cast("long"), F.lit(SECONDS_PER_DAY)) / F.lit(float(SECONDS_PER_DAY))


def scaled_amount(df: DataFrame, mean: Column, std: Column, amount: str = "Amount") -> Column:
    """(Amount - mean) / (std + 1e-6); 0.0 when ``df`` has no such column."""
    if amount not in df.columns:
        return F.lit(0.0)
    return (F.col(amount) - mean) / (std + F.lit(1e-6))


def control_columns(key: Column, seed: int = 42) -> dict[str, Column]:
    """Reproducible noise features from the key hash: a floor for feature importance."""
    k = key.cast("string")

    def h(tag: str) -> Column:
        return key_hash(F.concat(F.lit(f"{seed}:{tag}:"), k))

    return {
        "ip_risk_dummy": h("ip") / F.lit(TWO_POW_32),
        "device_flag_dummy": F.pmod(h("device"), F.lit(2)).cast("double"),
        "merchant_risk_dummy": h("merchant") / F.lit(TWO_POW_32),
    }


def raw_feature_columns(df: DataFrame, key: str = "txn_id", target: str = "Class") -> list[str]:
    """Numeric columns in table order, without keys and the target."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in NOT_FEATURES | {key, target}
    ]


def amount_stats(df: DataFrame, amount: str = "Amount") -> DataFrame:
    """One row: mean and sample std of the non-NULL amounts; both NULL without such a column."""
    if amount not in df.columns:
        return df.agg(F.lit(None).cast("double").alias("amount_mean"), F.lit(None).cast("double").alias("amount_std"))
    return df.agg(F.avg(amount).alias("amount_mean"), F.stddev_samp(amount).alias("amount_std"))


def transaction_features(
    df: DataFrame, key: str = "txn_id", target: str = "Class", stats: DataFrame | None = None, seed: int = 42
) -> DataFrame:
    """key, target, raw numeric features (as double, Time kept as is), then the derived five.

    amount_scaled = (Amount - mean) / (std + 1e-6) with ``stats`` (one row of amount_mean,
    amount_std), by default taken from ``df`` itself. NULLs stay NULL.
    """
    if target not in df.columns:
        raise ValueError(f"target column {target} is missing")
    stats = stats if stats is not None else amount_stats(df)
    raw = raw_feature_columns(df, key, target)
    ctrl = control_columns(F.col(key), seed)
    joined = df.crossJoin(F.broadcast(stats.select("amount_mean", "amount_std")))
    return joined.select(
        key,
        target,
        *[F.col(c) if c == "Time" else F.col(c).cast("double").alias(c) for c in raw],
        scaled_amount(df, F.col("amount_mean"), F.col("amount_std")).alias("amount_scaled"),
        time_of_day(df).alias("time_mod_day"),
        *[col.alias(name) for name, col in ctrl.items()],
    )


@dataclass(frozen=True)
class LinearFraudModel:
    """A stored linear scorer: scaler, coefficients and feature order."""

    features: list[str]
    center: list[float]
    scale: list[float]
    coef: list[float]
    intercept: float
    threshold: float
    amount_mean: float
    amount_std: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearFraudModel":
        try:
            rows = spark.read.parquet(path).orderBy("position").collect()
        except Exception as exc:
            raise FileNotFoundError(f"no stored fraud model at {path}") from exc
        if not rows:
            raise ValueError(f"stored fraud model at {path} is empty")
        first = rows[0]
        return cls(
            features=[r.feature for r in rows],
            center=[float(r.center) for r in rows],
            scale=[float(r.scale) for r in rows],
            coef=[float(r.coef) for r in rows],
            intercept=float(first.intercept),
            threshold=float(first.threshold),
            amount_mean=float(first.amount_mean),
            amount_std=float(first.amount_std),
        )

    def feature_values(self, df: DataFrame, key: str = "txn_id", seed: int = 42) -> dict[str, Column]:
        """Each model feature as a column, NULL -> 0.0, absent columns -> 0.0."""
        derived: dict[str, Column] = {
            "amount_scaled": scaled_amount(df, F.lit(self.amount_mean), F.lit(self.amount_std)),
            "time_mod_day": time_of_day(df),
            **control_columns(F.col(key), seed),
        }
        out = {}
        for name in self.features:
            if name in derived:
                col = derived[name]
            elif name in df.columns:
                col = F.col(name)
            else:
                col = F.lit(0.0)
            out[name] = F.coalesce(col.cast("double"), F.lit(0.0))
        return out

    def scaled_values(self, df: DataFrame, key: str = "txn_id") -> dict[str, Column]:
        vals = self.feature_values(df, key)
        return {
            f: (vals[f] - F.lit(c)) / F.lit(s) for f, c, s in zip(self.features, self.center, self.scale)
        }

    def logit(self, df: DataFrame, key: str = "txn_id") -> Column:
        scaled = self.scaled_values(df, key)
        z = F.lit(self.intercept)
        for f, w in zip(self.features, self.coef):
            z = z + F.lit(w) * scaled[f]
        return z

    def unscaled_weights(self) -> tuple[list[float], float]:
        """Coefficients and intercept that give the same logit from feature values before scaling."""
        weights = [w / s for w, s in zip(self.coef, self.scale)]
        return weights, self.intercept - sum(w * c for w, c in zip(weights, self.center))


def risk_tier(p: Column) -> Column:
    return F.when(p >= HIGH_TIER, "HIGH").when(p >= SERVING_THRESHOLD, "MEDIUM").otherwise("LOW")


def score_transactions(
    df: DataFrame, model: LinearFraudModel, key: str = "txn_id", keep: list[str] | None = None, with_logit: bool = False
) -> DataFrame:
    """key, fraud_proba, predicted_fraud, risk_tier, risk_pct, Class (when present), then ``keep``."""
    z = model.logit(df, key)
    scored = df.select("*", z.alias("_z")).withColumn("fraud_proba", sigmoid(F.col("_z")))
    p = F.col("fraud_proba")
    cls = [F.col("Class").cast("int").alias("Class")] if "Class" in df.columns else []
    return scored.select(
        key,
        p.alias("fraud_proba"),
        (p >= model.threshold).cast("int").alias("predicted_fraud"),
        risk_tier(p).alias("risk_tier"),
        F.floor(p * 100).cast("int").alias("risk_pct"),
        *cls,
        *([F.col("_z").alias("z")] if with_logit else []),
        *[c for c in (keep or [])],
    )


def linear_attribution_array(df: DataFrame, model: LinearFraudModel, key: str = "txn_id") -> DataFrame:
    """key and array<struct<position, feature, attribution>> against the mean scaled row.

    The background means are one global aggregate (a single row, broadcast).
    """
    scaled = model.scaled_values(df, key)
    names = model.features
    wide = df.select(key, *[scaled[f].alias(f"_s{i}") for i, f in enumerate(names)])
    means = wide.agg(*[F.avg(f"_s{i}").alias(f"_b{i}") for i in range(len(names))])
    joined = wide.crossJoin(F.broadcast(means))
    arr = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f).alias("feature"),
                (F.lit(w) * (F.col(f"_s{i}") - F.col(f"_b{i}"))).alias("attribution"),
            )
            for i, (f, w) in enumerate(zip(names, model.coef))
        ]
    )
    return joined.select(key, arr.alias("attributions"))


REQUEST_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def request_rejection(amount: Column, txn_time: Column) -> Column:
    """'missing_amount', 'bad_time' or NULL for a valid scoring request."""
    valid_time = txn_time.isNotNull() & txn_time.rlike(REQUEST_TIME)
    return F.when(amount.isNull(), "missing_amount").when(~valid_time, "bad_time")


def request_as_transaction(requests: DataFrame) -> DataFrame:
    """A form request as a transaction row: Time = seconds since midnight, Amount = amount.

    The form supplies no V1..V28; the model reads them as 0.0.
    """
    parts = F.split(F.col("txn_time"), ":")
    seconds = parts[0].cast("long") * 3600 + parts[1].cast("long") * 60 + parts[2].cast("long")
    return requests.select(
        *[c for c in requests.columns if c != "amount"],
        seconds.alias("Time"),
        F.col("amount").alias("Amount"),
    )


def risk_insights(df: DataFrame) -> list[Column]:
    """Four independent flags of a scored request (amount as ``Amount``); NULL gives false."""
    return [
        F.coalesce(F.col("ip_risk") > 70, F.lit(False)).alias("high_ip_risk"),
        F.coalesce(F.col("geo_distance") > 1000, F.lit(False)).alias("unusual_location"),
        F.coalesce(F.col("fraud_proba") >= 0.8, F.lit(False)).alias("high_probability"),
        F.coalesce(F.col("Amount") > 2000, F.lit(False)).alias("high_amount"),
    ]
