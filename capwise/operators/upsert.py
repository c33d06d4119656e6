"""Keyed upsert on parquet tables kept as committed versions.

A table is a folder of versions ``<table>/v=<n>/``; a version counts once
Spark's job commit has written its ``_SUCCESS`` marker, and readers always
take the highest committed one.  An upsert reads the current version, keeps
the stored rows whose key is not incoming, adds the incoming rows, and writes
the result as the next version.  A failed write leaves no marker and is never
read, so a rerun after a stop converges to the same table; nothing is ever
overwritten in place, so reading and writing one table in a job is safe.
When the incoming rows change nothing, no version is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capwise.session import materialize


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


class VersionedTable:
    """One keyed table stored as committed parquet versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)

    def versions(self) -> list[int]:
        return _committed_versions(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.versions())

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v={v}"

    def read(self) -> DataFrame:
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self._version_path(vs[-1]))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _next_version(self) -> int:
        # Skip version numbers of failed writes as well as committed ones.
        fs, p = _fs(self.spark, self.path)
        taken = [-1]
        if fs.exists(p):
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if name.startswith("v=") and name[2:].isdigit():
                    taken.append(int(name[2:]))
        return max(taken) + 1

    def write(self, df: DataFrame) -> int:
        """Commit ``df`` (cast to the table schema) as the next version."""
        v = self._next_version()
        conformed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        conformed.write.mode("errorifexists").parquet(self._version_path(v))
        return v

    def create_if_absent(self, seed: DataFrame | None = None) -> bool:
        """Create the table (empty, or from ``seed``) unless it exists."""
        if self.exists():
            return False
        self.write(seed if seed is not None else self.spark.createDataFrame([], self.schema))
        return True

    def upsert(self, incoming: DataFrame) -> int:
        """Insert new keys, overwrite existing ones (nulls included); return rows sent.

        Nothing is deleted.  Incoming rows must be unique on the key.
        """
        rows = incoming.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        rows = materialize(rows, "incoming")  # three jobs read them
        current = self.read()
        # Rows that would change the table; an empty set means nothing to write.
        changes = rows.exceptAll(current.join(rows.select(*self.key), self.key, "left_semi"))
        sent = rows.count()
        if sent == 0 or changes.isEmpty():
            return sent
        merged = current.join(rows.select(*self.key), self.key, "left_anti").unionByName(rows)
        self.write(merged)
        return sent
