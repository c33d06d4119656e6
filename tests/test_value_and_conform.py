from pyspark.sql import functions as F

from capwise.functions.conform import (
    conform_float, conform_int, conform_string, first_column_by_pattern, row_sum_by_pattern)
from capwise.functions.value import value_metric, value_tier


def test_tiers_are_right_closed(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.05,), (0.15,), (0.150001,), (None,), (float("nan"),)], "m double")
    got = [r[0] for r in df.select(value_tier(F.col("m"))).collect()]
    assert got == ["overpaid", "overpaid", "fair", "solid", "elite", None, None]


def test_metric_nulls_on_zero_or_missing(spark):
    df = spark.createDataFrame([(0.3, 2.0), (0.3, 0.0), (None, 2.0), (float("nan"), 2.0), (-0.2, 4.0)], "e double, a double")
    assert [r[0] for r in df.select(value_metric(F.col("e"), F.col("a"))).collect()] == [0.15, None, None, None, -0.05]


def test_conformance(spark):
    df = spark.createDataFrame([(0.125, 2.9, "  "), (2.675, -2.9, " QB "), (float("nan"), None, None)],
                               "f double, i double, s string")
    got = df.select(conform_float(F.col("f"), 2), conform_int(F.col("i")), conform_string(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(0.12, 2, None), (2.68, -2, "QB"), (None, None, None)]


def test_pattern_columns(spark):
    df = spark.createDataFrame([(2, None, 1.234, 9.0), (None, None, None, 1.0)],
                               "a_touchdowns int, b_touchdowns int, fantasy_points double, fantasy_points_ppr double")
    got = df.select(row_sum_by_pattern(df, "touchdown"), first_column_by_pattern(df, "fantasy_points")).collect()
    assert [tuple(r) for r in got] == [(2, 1.23), (None, None)]
    none = spark.createDataFrame([(1,)], "x int")
    assert none.select(row_sum_by_pattern(none, "touchdown")).first()[0] is None
