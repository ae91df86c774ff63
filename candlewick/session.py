"""Spark session helpers: the settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock time, ANSI casts, adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition coalescing).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
# Recording the source line of every column expression takes longer than planning them.
# Spark reads this setting when a session starts only.
START_CONF = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def build_session(app_name: str = "candlewick", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the job settings.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide; locally
    pass e.g. ``local[8]``.  ``spark.checkpoint.dir`` is only set when neither the
    cluster configuration nor ``extra`` names one, and then only for local masters.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (JOB_CONF | START_CONF).items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system folder.  Only a local
    master without the setting gets a fresh private folder, as in tests.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="candlewick-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/candlewick/{label}-{uuid.uuid4().hex[:12]}"
