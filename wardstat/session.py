"""Session helpers: the shared checkpoint folder and per-run scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the configuration.  Only a local-mode session without either gets a
    fresh temporary folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardstat-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/wardstat-{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, stored under the checkpoint root.

    The shuffle files that were written to compute it are removed at once; else
    they stay until the driver happens to collect its garbage.
    """
    conf, clean_up = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(clean_up, "false")
    conf.set(clean_up, "true")
    try:
        return frame.select("*").checkpoint()  # a new frame, since one takes the setting when it is made
    finally:
        conf.set(clean_up, before)
