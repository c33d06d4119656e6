"""Deliveries appended per micro-batch, and results kept current from them.

Each micro-batch writes its rows to a folder of its own under ``<path>/rows``.  A
batch that was stopped is run again over the same input and overwrites its folder,
so nothing is counted twice or lost.  Stored rows are never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capwise.operators.upsert import _fs


def append(batch: DataFrame, path: str, batch_id: int, *parts: str) -> DataFrame:
    """Write the rows of one batch, split on the columns ``parts``, and read them back."""
    folder = f"{path}/rows/batch={batch_id}"
    batch.write.mode("overwrite").partitionBy(*parts).parquet(folder)
    return batch.sparkSession.read.schema(batch.schema).parquet(folder)


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches so far."""
    return read_if_there(spark, f"{path}/rows", schema).select(*schema.fieldNames())


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that is absent, and so empty, until something was delivered."""
    fs, folder = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(folder) else spark.createDataFrame([], schema)


def keep_current(path: str, part: str, compute: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``<path>/result`` equal to ``compute`` over all deliveries.

    ``compute`` groups by ``part`` (a season, a year), among others.  A batch computes
    only the parts that it delivers to, from all their stored rows, and overwrites
    only those, so sums equal a batch computation.  A row must keep its part
    across versions.  Rows without a part form one of their own.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        touched = append(batch, path, batch_id, part).select(part).distinct()
        values = [r[0] for r in touched.collect()]
        if not values:
            return
        stored = appended(batch.sparkSession, path, batch.schema)
        stored = stored.where(F.col(part).isin([v for v in values if v is not None])
                              | (F.col(part).isNull() & F.lit(None in values)))
        # The mark makes a part whose last result row is gone be overwritten as well.
        marks = touched.withColumn("_mark", F.lit(True))
        (compute(stored).unionByName(marks, allowMissingColumns=True)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(f"{path}/result"))
    return process


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The result that ``keep_current`` holds."""
    marked = T.StructType([*schema.fields, T.StructField("_mark", T.BooleanType())])
    return read_if_there(spark, f"{path}/result", marked).where("_mark is null").select(*schema.fieldNames())
