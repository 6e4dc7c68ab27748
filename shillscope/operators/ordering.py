"""Global order without a single-task window.

A window with no PARTITION BY moves every row into one task. These helpers get
the same answers with work spread over the cluster:

* ``sequential_ids`` numbers rows in stored order (file path, then row index)
  straight off the scan: each scan task numbers its own rows, and only one small
  row per file segment is shuffled to compute the offsets.
* ``global_rank`` range-partitions on the sort key (Spark samples the boundaries, so
  ties on a leading column are still spread by the later columns), numbers rows
  within each sorted partition and adds per-partition offsets. The sorted table is
  checkpointed once so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shillscope.sources.tables import SOURCE_FILE, SOURCE_ROW, checkpoint_root

PID = "_seq_pid"
MID = "_seq_mid"
_PID = PID
_MID = MID

#: File segments whose offsets are sent to every task at most; about 25 MB.
BROADCAST_SEGMENTS = 100_000


def join_offsets(rows: DataFrame, offsets: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the offset of their file segment, without a shuffle of the rows while the segments are few.

    ``offsets`` has one row per segment, so it grows with the number of files; it is worked
    out once and counted. Beyond BROADCAST_SEGMENTS both sides meet by their keys, a file at a time.
    """
    checkpoint_root(rows.sparkSession)
    offsets = offsets.checkpoint()
    return rows.join(F.broadcast(offsets) if offsets.count() <= BROADCAST_SEGMENTS else offsets, keys)


def sequential_ids(df: DataFrame, out_col: str = "seq") -> DataFrame:
    """Add a gapless zero-based position in stored order (file path, then row index).

    ``df`` must carry the scan position columns (``read_table(..., with_position=True)``)
    and must not have been shuffled since the scan; filters and projections are fine.
    Rows of one file segment are contiguous inside a scan task, so the position is the
    segment's offset plus the row's ordinal among the task's kept rows.
    """
    tagged = df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    segments = tagged.groupBy(_PID, SOURCE_FILE).agg(
        F.min(_MID).alias("_seg_mid0"),
        F.min(SOURCE_ROW).alias("_seg_row0"),
        F.count(F.lit(1)).alias("_seg_n"),
    )
    # One row per file segment (about one per 128 MB of input): small enough for one task.
    order = Window.orderBy(SOURCE_FILE, "_seg_row0").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.withColumn("_seg_off", F.coalesce(F.sum("_seg_n").over(order), F.lit(0)))
    return (
        join_offsets(tagged, offsets.select(_PID, SOURCE_FILE, "_seg_mid0", "_seg_off"), [_PID, SOURCE_FILE])
        .withColumn(out_col, F.col("_seg_off") + F.col(_MID) - F.col("_seg_mid0"))
        .drop(_PID, _MID, "_seg_mid0", "_seg_off")
    )


def spread_in_source_order(df: DataFrame, min_partitions: int) -> DataFrame:
    """Split a scan with fewer than ``min_partitions`` tasks into contiguous, sorted
    ranges of (file, row), so expensive per-row work runs in parallel while every task
    still holds one stretch of stored order. Large inputs are returned untouched."""
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartitionByRange(min_partitions, SOURCE_FILE, SOURCE_ROW).sortWithinPartitions(SOURCE_FILE, SOURCE_ROW)


def spread_small_scan(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin a scan with fewer than ``min_partitions`` tasks over that many, for
    expensive per-row work whose result does not depend on stored order. Large inputs
    are returned untouched."""
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def even_partitions(df: DataFrame, jobs: int = 1) -> DataFrame:
    """``df`` for a job that passes over it many times: no core does two partitions while others wait.

    A pass over 16 partitions takes 12 cores as long as one over 24. With at most one
    partition a core, or with many, the rows stay where they are. Of several ``jobs`` at
    the same time, each gets its share of the cores.
    """
    cores = -(-df.sparkSession.sparkContext.defaultParallelism // jobs)
    return df.repartition(cores) if cores < df.rdd.getNumPartitions() < 8 * cores else df


def number_staged_rows(staged: DataFrame, out_col: str = "seq") -> DataFrame:
    """Gapless zero-based position in stored order for a table read back from Parquet.

    ``staged`` must have been written straight from tasks that each held stretches of
    stored order (a scan, or ``spread_in_source_order``) and carry the scan position
    columns. Each written file then holds runs of consecutive source rows, so a row's
    position is its run's offset plus its row index inside the written file; only
    three small columns are read to find the runs.
    """
    t = staged.select(
        "*", F.col("_metadata.file_path").alias("_stg_file"), F.col("_metadata.row_index").alias("_stg_row")
    )
    runs = t.groupBy("_stg_file", SOURCE_FILE).agg(
        F.min("_stg_row").alias("_run_stg0"), F.min(SOURCE_ROW).alias("_run_row0"), F.count(F.lit(1)).alias("_run_n")
    )
    # One row per written file and source file: small enough for one task.
    order = Window.orderBy(SOURCE_FILE, "_run_row0").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_run_off", F.coalesce(F.sum("_run_n").over(order), F.lit(0)))
    return (
        join_offsets(t, offsets.select("_stg_file", SOURCE_FILE, "_run_stg0", "_run_off"), ["_stg_file", SOURCE_FILE])
        .withColumn(out_col, F.col("_run_off") + F.col("_stg_row") - F.col("_run_stg0"))
        .drop("_stg_file", "_stg_row", "_run_stg0", "_run_off")
    )


def sorted_checkpoint(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with partition id and in-partition
    ordinal columns, checkpointed so later passes see the same partitions."""
    checkpoint_root(df.sparkSession)
    return (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def global_rank(df: DataFrame, order: list[Column], out_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end with a unique key) for the positions to be
    reproducible.
    """
    ranked = sorted_checkpoint(df, order)
    per_part = ranked.groupBy(_PID).agg(F.min(_MID).alias("_p_mid0"), F.count(F.lit(1)).alias("_p_n"))
    # One row per sorted partition.
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_p_off", F.coalesce(F.sum("_p_n").over(w), F.lit(0)))
    return (
        ranked.join(F.broadcast(offsets.select(_PID, "_p_mid0", "_p_off")), _PID)
        .withColumn(out_col, F.col("_p_off") + F.col(_MID) - F.col("_p_mid0") + 1)
        .drop(_PID, _MID, "_p_mid0", "_p_off")
    )


def prefix_sums(df: DataFrame, order: list[Column], value_cols: list[str], suffix: str = "_before") -> DataFrame:
    """For each row, the sums of ``value_cols`` over all rows strictly before it in ``order``.

    Rows are range-partitioned by the order; a window inside each sorted partition and a
    small table of partition totals give the running sums.
    """
    ranked = sorted_checkpoint(df, order)
    totals = ranked.groupBy(_PID).agg(*[F.sum(c).alias(f"_p_{c}") for c in value_cols])
    w_parts = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *[F.coalesce(F.sum(f"_p_{c}").over(w_parts), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    w_in = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, -1)
    out = ranked.join(F.broadcast(offsets), _PID)
    for c in value_cols:
        out = out.withColumn(c + suffix, F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    return out.drop(_PID, _MID, *[f"_o_{c}" for c in value_cols])
