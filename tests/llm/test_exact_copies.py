import hashlib
import random

import pytest
from pyspark.sql import functions as F

from capwise.llm import exact_copies

SCHEMA = "doc_id long, text string, digest string, n long"


def expected(rows, largest):
    pick = max if largest else min
    groups = {}
    for doc, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    out = []
    for doc, text, *_ in rows:
        ids = [i for i in groups[text or ""] if i is not None]
        keep = pick(ids) if ids else None
        out.append((doc, keep, len(groups[text or ""]), doc == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def marked(spark, rows, largest, partitions=7):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    got = exact_copies.mark_copies(docs, largest).withColumn("digest", F.lower(F.hex("digest"))).collect()
    return sorted((tuple(r) for r in got), key=str)


def test_copies_equal_a_plain_grouping(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "a", "A", "a ", "é", "e\u0301", "long " * 200_000, *(f"text {i}" for i in range(60))]
    rows = [(i, rng.choice(texts), "x", 1) for i in range(-200, 600)]
    rows += [(1000 + i, "very common", None, None) for i in range(3000)]
    rows += [(5, "again", "x", 1)] * 3 + [(None, "again", None, 1), (None, "nobody knows me", None, 1)]
    for largest in (False, True):
        assert marked(spark, rows, largest) == expected(rows, largest)
    assert marked(spark, [], True) == []


@pytest.fixture()
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, before)


def test_rounds_end_with_one_entry_for_each_text(spark, small_batches):
    rows = spark.range(0, 4000, 1, 16).select(
        F.col("id"), F.unhex(F.sha2((F.col("id") % 700).cast("string"), 256)).alias("digest"), F.xxhash64(F.col("id") % 700).alias("proof"))
    for partitions in (1, 5, 40, 300):
        got = exact_copies.groups(rows, partitions)
        assert got.rdd.getNumPartitions() >= partitions
        assert got.agg(F.count("n"), F.sum("n"), F.max("id")).first() == (700, 4000, 699)
