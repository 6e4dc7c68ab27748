"""Reading inputs, staging intermediate tables and exporting reports.

Stage tables are written under a workspace folder taken from the session's
``spark.checkpoint.dir`` (the shared folder a cluster names for lineage cuts),
so every executor can read them back and a lost executor never loses a stage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one Parquet table of a data folder.

    With ``with_position`` the rows also carry their file path and row index within
    that file, which gives a stable stored order without any shuffle.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(SOURCE_FILE),
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stage tables.

    Uses ``spark.checkpoint.dir`` when the session names one. Only a local-mode
    session without one gets a fresh temporary folder; a cluster session must name
    a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shillscope-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/shillscope/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a stage result as Parquet and read it back, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A table that an earlier run stored; a clear error when it isn't there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"nothing is stored at {path}") from exc


def export_csv(df: DataFrame, path: str) -> str:
    """Write a report as headed UTF-8 CSV, one headed part file per task.

    For a sorted frame the part files, read in name order, hold the rows in sort order,
    so the report never has to pass through a single task.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return path
