"""Session helpers: shared storage folder and a ready-made local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored layers.

    Taken from the session (``spark.checkpoint.dir`` or the SparkContext's
    checkpoint folder). Only when neither is set, as in a bare local
    session, a fresh folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    made = tempfile.mkdtemp(prefix="flowsight-")
    sc.setCheckpointDir(made)
    return made


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job's stored tables under the shared folder.

    With ``run`` given the folder is stable, so a rerun or restart finds the
    state of the earlier attempt; without it every call gets a new folder.
    """
    run = run or uuid.uuid4().hex
    return f"{shared_dir(spark)}/flowsight/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster defaults this library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("flowsight")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("FLOWSIGHT_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
