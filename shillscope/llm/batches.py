"""Row-wise Python work over Arrow batches, in slices a Python worker can hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048
#: Rows that Spark sends to a Python worker at once, at most.
SENT_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` for rows with long texts.

    Spark's usual 10,000 rows a batch are tens of megabytes of text, held several times
    over by executor and Python worker. The session's batch size is lowered to SENT_ROWS
    and stays so, because the batches are only cut when the result is used.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= SENT_ROWS:
        conf.set(BATCH_SETTING, str(SENT_ROWS))
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about SLICE_BYTES of ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and (held + size > SLICE_BYTES or i - start >= SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """df without the columns whose names, in any letter case, are about to be added."""
    taken = {n.lower() for n in names}
    return df.select([df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def values_of(array: pa.Array) -> list:
    """Python values of a column; number lists come as NumPy arrays, which is far cheaper."""
    if not pa.types.is_list(array.type):
        return array.to_pylist()
    flat, ends = array.values.to_numpy(zero_copy_only=False), array.offsets.to_numpy()
    return [None if gone else flat[a:b] for gone, a, b in zip(array.is_null().to_pylist(), ends[:-1], ends[1:])]


def add_columns(df: DataFrame, column: str, added: T.StructType, start: Callable[[], Callable[[list], list[list]]]) -> DataFrame:
    """df with columns worked out from ``column`` (text, binary or arrays), row by row.

    ``start`` runs once per task and returns the function that turns a list of values
    into one list per added column. Columns of df with an added column's name are
    replaced; all others pass through untouched.
    """
    key = next(c for c in df.columns if c.lower() == column.lower())
    clash = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in clash]
    schema = T.StructType(kept + list(added.fields))
    names, arrow = [f.name for f in kept], to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, key) if not pa.types.is_list(batch.schema.field(key).type) else pieces(batch):
                made = work(values_of(part.column(key)))
                arrays = [part.column(n) for n in names] + [pa.array(v, f.type) for v, f in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, names + arrow.names)

    return map_texts(df, run, schema)


def pieces(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
