import os

from pyspark.sql import types as T

from capwise.operators.upsert import VersionedTable

# People, teams, pages and money in these tests are made up for the test.

SCHEMA = T.StructType([T.StructField("player_id", T.StringType()), T.StructField("v", T.StringType())])


def test_upsert_semantics_and_idempotence(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), SCHEMA, ["player_id"])
    table.create_if_absent(spark.createDataFrame([("a", "1"), ("b", "2")], SCHEMA))
    incoming = spark.createDataFrame([("b", None), ("c", "3")], SCHEMA)
    assert table.upsert(incoming) == 2
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", "1"), ("b", None), ("c", "3")]
    versions = table.versions()
    assert table.upsert(incoming) == 2
    assert table.versions() == versions
    assert table.upsert(spark.createDataFrame([], SCHEMA)) == 0


def test_uncommitted_version_is_ignored(spark, scratch):
    path = os.path.join(scratch, "t")
    table = VersionedTable(spark, path, SCHEMA, ["player_id"])
    table.create_if_absent(spark.createDataFrame([("a", "1")], SCHEMA))
    # A version folder without its commit marker, as a stopped write leaves it.
    spark.createDataFrame([("zz", "9")], SCHEMA).write.parquet(os.path.join(path, "v=7"))
    os.remove(os.path.join(path, "v=7", "_SUCCESS"))
    assert [tuple(r) for r in table.read().collect()] == [("a", "1")]
    table.upsert(spark.createDataFrame([("b", "2")], SCHEMA))
    assert table.versions()[-1] == 8
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", "1"), ("b", "2")]
