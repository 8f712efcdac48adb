"""Session-scoped settings: where jobs keep their stage tables and checkpoints.

On a cluster every stage table, checkpoint and streaming state directory must
live on shared storage.  The shared folder is the one the cluster names in
``spark.checkpoint.dir``; we read it from the running session.  Only a local
session (``local[...]`` master, as in tests) may fall back to a fresh
temporary folder, and even then the folder is registered as the session's
checkpoint directory so that ``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_CONF = "spark.tripforge.work.dir"
_RUN_CONF = "spark.tripforge.run.name"


def _conf(spark: SparkSession, key: str) -> str | None:
    """A setting from the session, falling back to the context's start-up conf."""
    return spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None) or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables and checkpoints of this session."""
    explicit = _conf(spark, _WORK_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: a cluster run needs a shared folder "
            "for stage tables and checkpoints"
        )
    local = tempfile.mkdtemp(prefix="tripforge-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(_WORK_CONF, local)
    return local


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder of ``job`` under the shared folder.

    With ``spark.tripforge.run.name`` set, the same name leads to the same
    folder, so a job run again finds its stored output and resumes.  Without a
    name every call gets a fresh folder."""
    run = _conf(spark, _RUN_CONF)
    return f"{shared_dir(spark)}/tripforge/{run}/{job}" if run else scratch_dir(spark, job)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/tripforge/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint(eager=True)
