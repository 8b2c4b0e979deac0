"""Session helpers: the shared working folder and a session for command-line use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Smallest shuffle partition adaptive execution coalesces to (see ``build_session``).
MIN_PARTITION_SIZE = "256k"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor; jobs write lineage cuts,
    stream progress and intermediate tables under it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/starlane-{purpose}-{uuid.uuid4().hex}"


def build_session(app_name: str = "starlane", master: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones. The route search joins small
    inputs into many rows (station pairs times commodities), so the smallest
    coalesced partition is kept small: a stage whose input is a few megabytes
    but whose output is large still runs as many tasks. Timestamps are UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", MIN_PARTITION_SIZE)
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def new_id() -> str:
    return uuid.uuid4().hex


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once as Parquet under the shared checkpoint root and read it back.

    This cuts the lineage like a checkpoint, but computes the input a single
    time and stores it columnar; a lost executor re-reads the files instead of
    recomputing earlier stages.
    """
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
