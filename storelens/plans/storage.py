"""Where jobs keep intermediate and result tables.

Long plans are cut with tables written to the shared folder named by the session's
``spark.checkpoint.dir``; this survives lost executors, unlike a cached or locally
checkpointed block.  The folder must be shared storage on a cluster.
Only a single-machine ``local`` session without a configured folder gets a private one
under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only for a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-checkpoint-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder and read it back.

    Like a reliable checkpoint this cuts the lineage and survives lost executors, but the
    data is stored columnar and compressed instead of as serialized rows.
    """
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, stored and dealt by ``keys`` to as many tasks as get some ``rows`` rows each.

    For steps that make many rows of one: a task's memory then stays the same as the table grows.
    """
    stored = materialize(df)
    return stored.repartition(stored.count() // rows + 1, *keys)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/storelens-{purpose}-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` replacing any earlier content, then read it back.

    The old content goes before the new is complete: after a stop there is no result until
    the rerun, but never a partial or a doubled one.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; other read errors surface."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
