"""Running state of an entity over its ordered rows, as a parallel scan.

Each row turns the state h into ``decay * h + drive``, starting from 0. Neither depends on
the state, so a stretch of rows acts on whatever enters it as one such step: its decays
multiplied, and the state it reaches from 0. An entity with very many rows is therefore
split over tasks: rows are range-partitioned by entity and order, the stretches at the ends
of the partitions are joined up, one row per partition, and every partition then takes up
the state that enters it. No history is cut off and no row is sent to another partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shillscope.operators.ordering import MID, PID, sorted_checkpoint

STATES = T.ArrayType(T.DoubleType())


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long number arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def number_arrays(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of number arrays."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def scan_runs(decay: np.ndarray, drive: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row, the product of decays and the state from 0 since its run began.

    ``starts`` are the positions at which runs begin. Stretches double in length with each
    pass, so a run of n rows takes about log2(n) passes over whole arrays.
    """
    decay, state = decay.copy(), drive.copy()
    place = np.arange(len(decay))
    place -= np.repeat(starts, np.diff([*starts, len(decay)]))
    reach = 1
    while len(late := np.flatnonzero(place >= reach)):
        state[late] += decay[late] * state[late - reach]
        decay[late] *= decay[late - reach]
        reach *= 2
    return decay, state


def run_starts(*columns: pa.Array) -> np.ndarray:
    """Positions at which any of the columns changes, the first row included."""
    lists = list(zip(*[c.to_pylist() for c in columns]))
    return np.array([i for i in range(len(lists)) if i == 0 or lists[i] != lists[i - 1]], int)


def _ends_of_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per partition: what the rows of its last entity do to a state."""
    held = None

    def row() -> pa.RecordBatch:
        ends, decay, state = held
        return pa.RecordBatch.from_arrays([*ends, number_arrays(decay[None]), number_arrays(state[None])], [PID, "_from", "_to", "decay", "state"])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts = run_starts(batch.column(PID))
        decay, state = scan_runs(matrix(batch.column("decay")), matrix(batch.column("drive")), starts)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            ends = [batch.column(c).slice(start, 1) for c in (PID, "_from", "_to")]
            if held is not None and held[0][0] != ends[0]:
                yield row()
                held = None
            before = held[1:] if held is not None else (1.0, 0.0)
            held = ends, decay[end - 1] * before[0], decay[end - 1] * before[1] + state[end - 1]
    if held is not None:
        yield row()


def _entering_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state that enters each partition, from all partitions in order."""
    last = state = None
    for batch in batches:
        found = []
        for _, first, final, decay, reached in zip(*[c.to_pylist() for c in batch.columns]):
            entering = state if state is not None and last == first else np.zeros(len(decay))
            found.append(entering)
            state = np.array(reached) + (np.array(decay) * entering if first == final else 0.0)
            last = final
        if found:
            yield pa.RecordBatch.from_arrays([batch.column(PID), number_arrays(np.array(found))], [PID, "_entering"])


def carried_states(rows: DataFrame, key: str, order: list[str], steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows with ``state``, the state of their ``key`` after them in ``order``.

    ``steps`` adds to a frame the number arrays ``decay`` and ``drive``, all of one length, row
    by row and without moving rows. ``order`` must leave no ties within a key, and ``key`` no
    nulls. Returns what ``steps`` returns, with ``state``.
    """
    ranked = sorted_checkpoint(rows, [F.asc(key), *[F.asc(c) for c in order]])
    # One row per partition, here and below.
    ends = F.broadcast(ranked.groupBy(PID).agg(F.min(key).alias("_from"), F.max(key).alias("_to")))
    last = steps(ranked.join(ends, PID).filter(F.col(key) == F.col("_to")))
    kind = rows.schema[key].dataType.simpleString()
    parts = last.select(PID, "_from", "_to", "decay", "drive").mapInArrow(_ends_of_partitions, f"{PID} int, _from {kind}, _to {kind}, decay array<double>, state array<double>")
    entering = parts.repartition(1).sortWithinPartitions(PID).mapInArrow(_entering_states, f"{PID} int, _entering array<double>")
    told = steps(ranked).join(F.broadcast(entering), PID)
    kept = [f for f in told.schema if f.name not in (PID, MID, "_entering", "state")]
    names = [f.name for f in kept]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = (None, None), None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            starts = run_starts(batch.column(PID), batch.column(key))
            decay, state = scan_runs(matrix(batch.column("decay")), matrix(batch.column("drive")), starts)
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                run = batch.column(PID)[start].as_py(), batch.column(key)[start].as_py()
                if run[0] != last[0]:
                    carried = np.array(batch.column("_entering")[start].as_py())
                elif run != last:
                    carried = None
                if carried is not None:
                    state[start:end] += decay[start:end] * carried
                last, carried = run, state[end - 1].copy()
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], number_arrays(state)], [*names, "state"])

    return told.mapInArrow(scan, T.StructType([*kept, T.StructField("state", STATES)]))


def decayed_state(
    df: DataFrame,
    key: str,
    order: list[str],
    drive: Column,
    decay: float = 0.5,
    readout: float = 1.0,
    out_col: str = "state",
) -> DataFrame:
    """Adds ``out_col``: readout x h after folding this row's drive into the entity's state."""
    rows = df.withColumn("_drive", F.coalesce(drive.cast("double"), F.lit(0.0)))
    steps = lambda part: part.withColumn("decay", F.array(F.lit(float(decay)))).withColumn("drive", F.array("_drive"))
    return carried_states(rows, key, order, steps).select(*df.columns, (F.col("state")[0] * readout).alias(out_col))
