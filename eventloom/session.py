"""Spark session settings and the shared working folder for checkpoints and staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Time zone UTC makes day boundaries and epoch
# conversions of zone-less timestamps mean UTC; AQE re-plans joins and coalesces
# small shuffle partitions at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpointed intermediates are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app: str = "eventloom", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with eventloom's defaults (overridable by ``conf``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    return d or spark.conf.get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and stream state.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary
    folder, which is then registered as its checkpoint directory; on a cluster a
    machine-local folder would not survive a lost executor, so it is an error.
    """
    d = _checkpoint_dir(spark)
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running eventloom jobs")
    d = tempfile.mkdtemp(prefix="eventloom-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the working root for one run of one job."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a result table to a new folder and return it as read back."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has written itself, in whatever storage it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds two branches of a plan that Spark
    would otherwise compute twice. A reliable checkpoint survives lost
    executors, unlike a local one.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
