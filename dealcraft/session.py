"""Session settings and lineage cutting.

The jobs expect adaptive query execution (runtime join selection, skew-join
splitting and partition coalescing).  ``configure`` applies those settings to
an existing session without overriding values the cluster already set.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on; applied only where the session has no value yet.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` where the session leaves a setting unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "dealcraft",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The folder comes from the context or from ``spark.checkpoint.dir``.  Only a
    local-mode session without either gets a fresh private folder, since there
    the driver's disk is the only disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="dealcraft-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and return the re-read frame.

    Used where a frame feeds several model fits, so a lost executor recomputes
    from the checkpoint instead of from the raw tables.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, job: str) -> str:
    """The folder of a job's stored table when the caller names none: one per session and job."""
    return f"{checkpoint_dir(spark)}/{job}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for an intermediate table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.urandom(6).hex()}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later reads, also after the loss of an executor, start from these files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Replaced:
    """A stored table with a new state again and again.  Storing one removes the state before it, which this object wrote."""

    def __init__(self, name: str):
        self.name, self.last = name, None

    def store(self, df: DataFrame) -> DataFrame:
        spark, before = df.sparkSession, self.last
        self.last = scratch_path(spark, self.name)
        df.write.parquet(self.last)
        if before:
            old = spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        return spark.read.schema(df.schema).parquet(self.last)
