import os
import warnings

from capwise.operators.changes import upsert_changes

SCHEMA = "id string, team string, plays int"


def test_changes_by_column(spark):
    stored = spark.createDataFrame([("a", "X", 1), ("b", None, None), ("c", "X", 3), ("d", "X", 4)], SCHEMA)
    incoming = spark.createDataFrame([("a", "Y", None), ("b", None, None), ("c", "X", 4), ("e", None, 1)], SCHEMA)
    assert sorted(map(tuple, upsert_changes(stored, incoming, "id").collect()), key=str) == [
        ("a", "plays", "lost", "1", None), ("a", "team", "update", "X", "Y"), ("c", "plays", "update", "3", "4"), ("e", None, "insert", None, None)]
