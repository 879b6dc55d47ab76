"""Session settings the jobs rely on, and fresh work folders for their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All feature tables are keyed by UTC minutes and days; format and parse in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Documents are long rows: hand them to Python workers fewer at a time, so that a batch takes some megabytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster it must be set, as every executor has to reach it. A local
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tapeflow-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/tapeflow/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Compute `df` once into a fresh work folder as Parquet and read it from there.

    Takes less room than `materialize`, and Spark knows the size of the result when it plans what follows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder and read it from there.

    Used where a result feeds two branches of one plan, which Spark would
    otherwise compute twice; it also cuts the lineage, so a lost executor
    recomputes from the checkpoint, not from the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
