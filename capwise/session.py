"""Session helpers: a tuned SparkSession and run-scoped scratch folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  ANSI mode stays on (division by zero and bad
# casts raise); the operators use try_divide and explicit NaN handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "capwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage only under this folder, so
    the data survives the loss of any executor.  The setting is read from the
    session; a session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "capwise", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _write(df: DataFrame, path: str) -> None:
    """Write a new table; the shuffle files that led to it go at once, as nothing reads them again."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        conf.set(key, before)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as parquet under the shared checkpoint root and read it back.

    This cuts the lineage in one job (an RDD checkpoint computes its input
    twice), keeps the data columnar, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    _write(df, path)
    return spark.read.parquet(path)


class Scratch:
    """Intermediate tables of one job, each readable until the job drops it.

    Every ``save`` writes one folder under the shared checkpoint root, and
    ``drop`` removes the folder again once no frame in use reads it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = run_folder(spark, purpose)
        self._made: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back; this cuts its lineage."""
        path = os.path.join(self._folder, uuid.uuid4().hex[:12])
        _write(df, path)
        saved = self._spark.read.parquet(path)
        self._made.append((saved, path))
        return saved

    def drop(self, *frames: DataFrame) -> None:
        """Delete the tables behind these frames, as ``save`` returned them; others are left alone."""
        for frame, path in [m for m in self._made if any(m[0] is f for f in frames)]:
            at = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            at.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(at, True)
            self._made = [m for m in self._made if m[0] is not frame]
