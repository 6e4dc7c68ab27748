"""Isolation forest over product features (Liu, Ting and Zhou, ICDM 2008).

Spark MLlib has no isolation forest, so it is composed from Spark pieces:

* sampling: each (product, tree) pair gets a hash; a pre-filter keeps about three
  times the sample size per tree, and a per-tree ``row_number`` keeps the psi
  smallest hashes. Only trees x 3 psi rows are shuffled, whatever the product count.
* fitting: ``groupBy(tree).applyInPandas`` grows one tree per task from its psi rows.
* scoring: the forest (at most 200 trees of at most 2 psi - 1 nodes, so about
  100,000 rows whatever the data size) is broadcast to ``mapInPandas``, which walks
  all trees for a whole Arrow batch at once with NumPy.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shillscope.functions.numeric import round_half_even

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, split double, left int, right int, size int, depth int"


def forest_size(n_products: int) -> tuple[int, int]:
    """(trees, sample size) by product count: fewer, larger trees for more products."""
    if n_products > 10_000:
        return 50, 256
    if n_products > 2_000:
        return 100, 512
    return 200, max(1, min(256, n_products))


def average_path(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def sample_for_trees(df: DataFrame, key: str, n_rows: int, trees: int, psi: int, seed: int) -> DataFrame:
    """The psi rows with the smallest hash(seed, tree, key) for every tree."""
    keep = min(1.0, 3.0 * psi / max(n_rows, 1)) if psi < n_rows else 1.0
    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    u = (F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)).cast("double") + 2.0**63) / 2.0**64
    pairs = df.select("*", tree).withColumn("_u", u).filter(F.col("_u") < F.lit(keep))
    w = Window.partitionBy("tree").orderBy("_u", key)
    return pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi).drop("_r", "_u")


def grow_tree(x: np.ndarray, rng: np.random.RandomState, limit: int) -> list[tuple]:
    """Nodes (node, feature, split, left, right, size, depth) of one isolation tree."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if depth >= limit or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(usable[rng.randint(usable.size)])
        split = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < split
        nodes[node_id][1] = f
        nodes[node_id][2] = split
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def fit_isolation_forest(
    df: DataFrame, key: str, features: list[str], seed: int = 42
) -> tuple[DataFrame, int, int]:
    """Node table of a fitted forest, with its tree count and sample size.

    ``df`` holds one row per entity with the (already scaled) feature columns.
    """
    n_rows = df.count()
    trees, psi = forest_size(n_rows)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    sample = sample_for_trees(df.select(key, *features), key, n_rows, trees, psi, seed)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        t = int(pdf["tree"].iloc[0])
        rng = np.random.RandomState((seed * 1_000_003 + t) % (2**32))
        x = pdf[features].to_numpy(dtype=float)
        rows = [(t, *node) for node in grow_tree(x, rng, limit)]
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "split", "left", "right", "size", "depth"])

    nodes = sample.groupBy("tree").applyInPandas(build, NODE_SCHEMA)
    return nodes, trees, psi


def score_isolation_forest(
    df: DataFrame, nodes: DataFrame, key: str, features: list[str], psi: int, out_col: str = "raw_score"
) -> DataFrame:
    """raw = -2^(-mean path length / c(psi)); lower is more anomalous."""
    table = nodes.orderBy("tree", "node").toPandas()
    trees = [g.sort_values("node") for _, g in table.groupby("tree")]
    arrays = [
        (
            g["feature"].to_numpy(int),
            g["split"].to_numpy(float),
            g["left"].to_numpy(int),
            g["right"].to_numpy(int),
            g["depth"].to_numpy(float) + average_path(g["size"].to_numpy(float)),
        )
        for g in trees
    ]
    c_psi = float(average_path(np.array([psi]))[0]) or 1.0
    n_trees = len(arrays)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            total = np.zeros(len(pdf))
            rows = np.arange(len(pdf))
            for feat, split, left, right, leaf_len in arrays:
                node = np.zeros(len(pdf), dtype=int)
                while True:
                    f = feat[node]
                    inner = f >= 0
                    if not inner.any():
                        break
                    fi = np.where(inner, f, 0)
                    go_left = x[rows, fi] < split[node]
                    nxt = np.where(go_left, left[node], right[node])
                    node = np.where(inner, nxt, node)
                total += leaf_len[node]
            mean_len = total / max(n_trees, 1)
            yield pd.DataFrame({key: pdf[key], out_col: -np.power(2.0, -mean_len / c_psi)})

    key_type = df.schema[key].dataType.simpleString()
    return df.select(key, *features).mapInPandas(score, f"{key} {key_type}, {out_col} double")


def anomaly_cutoff(scores: DataFrame, contamination: float = 0.15, col: str = "raw_score") -> float:
    """The contamination quantile of the training scores (rank error below 1e-5)."""
    return float(scores.agg(F.percentile_approx(col, contamination, 100_000)).first()[0])


def normalise_scores(scores: DataFrame, cutoff: float, col: str = "raw_score") -> DataFrame:
    """Adds is_anomaly (raw < cutoff) and temporal_score in [0, 1] over the scored batch."""
    bounds = scores.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = (F.col(col) - F.col("_hi")) / (F.col("_lo") - F.col("_hi") + F.lit(1e-9))
    score = round_half_even(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0)), 4) + F.lit(0.0)
    return (
        scores.crossJoin(F.broadcast(bounds))
        .withColumn("temporal_score", score)
        .withColumn("is_anomaly", (F.col(col) < F.lit(cutoff)).cast("int"))
        .drop("_lo", "_hi")
    )
