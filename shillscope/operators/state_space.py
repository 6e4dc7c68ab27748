"""Inference of a stored selective state-space network over sequences of transactions.

For each step with inputs f:

1. x = GELU(embed_norm(embed(f))); u and gate are the halves of in(x).
2. The state h (from 0) becomes decay * h + drive, with decay = the mean over the inner units
   of exp(softplus(delta(x)) * a), and drive = b(x) * mean(u). Neither depends on h.
3. y = c(x) . h; x = scan_norm(x + out(y * SiLU(gate))); x = x + mlp2(GELU(mlp1(mlp_norm(x)))).

The mean of x over a sequence gives its probability: sigmoid(head2(GELU(head1(head_norm(x))))).
Layer norms use epsilon 1e-5, a gain and a shift. GELU has the erf form, with erf from
Abramowitz and Stegun 7.1.26 (absolute error below 1.5e-7). The weights, some 75,000 numbers,
travel to the tasks with the functions; each Arrow batch is a handful of matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.operators.sequence import STATES, carried_states, matrix, number_arrays

EPS = 1e-5
#: Layers of the network; those marked so have no bias.
LAYERS = {name: name not in ("in", "a", "out") for name in ("embed", "embed_norm", "in", "delta", "b", "c", "a", "out", "scan_norm", "mlp_norm", "mlp1", "mlp2", "head_norm", "head1", "head2")}
#: Rows worked on at once; the decays take a few thousand numbers a row on the way.
ROWS = 500

Weights = dict[str, tuple[np.ndarray, np.ndarray]]


def erf(v: np.ndarray) -> np.ndarray:
    sign = np.sign(v)
    a = np.abs(v)
    t = 1.0 / (1.0 + 0.3275911 * a)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return sign * (1.0 - poly * np.exp(-a * a))


def gelu(v: np.ndarray) -> np.ndarray:
    return 0.5 * v * (1.0 + erf(v / np.sqrt(2.0)))


def load_weights(stored: DataFrame) -> Weights:
    """Weight and bias of every layer, from a table of layer, row, col and value.

    row is the output unit and col the input unit; for the rates ``a`` they are inner unit
    and state. A missing layer or weight is an error.
    """
    found = dict(list(stored.select("layer", "row", "col", "value").toPandas().groupby("layer")))

    def part(name: str) -> np.ndarray:
        if (t := found.get(name)) is None:
            raise ValueError(f"the stored network has no {name}")
        m = np.full((t["row"].max() + 1, t["col"].max() + 1), np.nan)
        m[t["row"], t["col"]] = t["value"]
        if np.isnan(m).any():
            raise ValueError(f"the stored network lacks weights of {name}")
        return m

    return {name: (part(f"{name}.weight"), part(f"{name}.bias")[:, 0] if biased else np.zeros(1)) for name, biased in LAYERS.items()}


def linear(w: Weights, layer: str, x: np.ndarray) -> np.ndarray:
    weight, bias = w[layer]
    return x @ weight.T + bias


def norm(w: Weights, layer: str, x: np.ndarray) -> np.ndarray:
    gain, shift = w[layer]
    centred = x - x.mean(axis=-1, keepdims=True)
    return centred / np.sqrt(x.var(axis=-1, keepdims=True) + EPS) * gain[:, 0] + shift


def embedded(w: Weights, f: np.ndarray) -> np.ndarray:
    return gelu(norm(w, "embed_norm", linear(w, "embed", f)))


def state_steps(w: Weights, f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each row of inputs does to the state: decay and drive."""
    x = embedded(w, f)
    u = np.split(linear(w, "in", x), 2, axis=-1)[0]
    delta = np.logaddexp(0.0, linear(w, "delta", x))
    decay = np.exp(delta[:, :, None] * w["a"][0]).mean(axis=1)
    return decay, linear(w, "b", x) * u.mean(axis=-1, keepdims=True)


def step_outputs(w: Weights, f: np.ndarray, state: np.ndarray) -> np.ndarray:
    """The network's output for each row of inputs, given the state after it."""
    x = embedded(w, f)
    gate = np.split(linear(w, "in", x), 2, axis=-1)[1]
    y = (linear(w, "c", x) * state).sum(axis=-1, keepdims=True)
    x = norm(w, "scan_norm", x + linear(w, "out", y * gate / (1.0 + np.exp(-gate))))
    return x + linear(w, "mlp2", gelu(linear(w, "mlp1", norm(w, "mlp_norm", x))))


def probability(w: Weights, mean: np.ndarray) -> np.ndarray:
    """Fraud probability from the mean output of each sequence."""
    z = linear(w, "head2", gelu(linear(w, "head1", norm(w, "head_norm", mean))))
    return 1.0 / (1.0 + np.exp(-z[:, 0]))


def score_steps(rows: DataFrame, key: str, w: Weights) -> DataFrame:
    """key and fraud_proba of every row on its own, a sequence of one step with inputs ``x``."""

    def infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), ROWS):
                part = pdf.iloc[start : start + ROWS]
                f = np.vstack(part["x"].to_numpy())
                # The state starts at 0, so after one step it is the drive.
                mean = step_outputs(w, f, state_steps(w, f)[1])
                yield pd.DataFrame({key: part[key].to_numpy(), "fraud_proba": probability(w, mean)})

    return rows.select(key, "x").mapInPandas(infer, f"{key} {rows.schema[key].dataType.simpleString()}, fraud_proba double")


def score_sequences(rows: DataFrame, key: str, order: list[str], w: Weights) -> DataFrame:
    """key, steps and fraud_proba: the network run over each key's rows in ``order``.

    ``rows`` has the inputs as the number array ``x``. A key's rows may lie in many tasks:
    the state passes between them, and their outputs are summed in parts.
    """
    kind = rows.schema[key].dataType.simpleString()

    def steps(part: DataFrame) -> DataFrame:
        names = part.columns

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    piece = batch.slice(start, ROWS)
                    made = state_steps(w, matrix(piece.column("x")))
                    yield pa.RecordBatch.from_arrays([*piece.columns, *map(number_arrays, made)], [*names, "decay", "drive"])

        return part.mapInArrow(run, T.StructType([*part.schema, T.StructField("decay", STATES), T.StructField("drive", STATES)]))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), ROWS):
                part = pdf.iloc[start : start + ROWS]
                out = pd.DataFrame(step_outputs(w, np.vstack(part["x"].to_numpy()), np.vstack(part["state"].to_numpy())))
                keys = part[key].reset_index(drop=True)
                total = out.groupby(keys).sum()
                yield pd.DataFrame({key: total.index, "steps": out.groupby(keys).size().to_numpy(), "total": list(total.to_numpy())})

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({key: pdf[key], "steps": pdf["steps"], "fraud_proba": probability(w, np.vstack(pdf["mean"].to_numpy()))})

    states = carried_states(rows.select(key, *order, "x"), key, order, steps).select(key, "x", "state")
    parts = states.mapInPandas(sums, f"{key} {kind}, steps long, total array<double>")
    width = w["out"][0].shape[0]
    mean = F.array(*[F.sum(F.col("total")[i]) / F.sum("steps") for i in range(width)])
    whole = parts.groupBy(key).agg(F.sum("steps").alias("steps"), mean.alias("mean"))
    return whole.mapInPandas(heads, f"{key} {kind}, steps long, fraud_proba double")
