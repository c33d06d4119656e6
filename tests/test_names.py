from pyspark.sql import functions as F

from capwise.functions.names import join_key, name_key, token_key

# People, teams, pages and money in these tests are made up for the test.


def _keys(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    return [r[0] for r in df.select(name_key(F.col("n"))).collect()]


def test_suffixes_punctuation_and_order(spark):
    names = ["V. Smith", "J.R. Smith", "JR Smith", "José Díaz-Lee Jr.", "III",
             "Ole Brandvik II", "T.-Q. O'Dell", "  Hal \t Zou ", "Smith Sr.", "Ivan IV"]
    assert _keys(spark, names) == ["smith", "jr smith", "smith", "jos dazlee", "",
                                   "ole brandvik", "tq odell", "hal zou", "smith", "ivan"]


def test_null_name_stays_null(spark):
    assert _keys(spark, [None]) == [None]


def test_token_key_sorts_words(spark):
    df = spark.createDataFrame([("lee ann",), ("",), ("b a c",)], "k string")
    assert [r[0] for r in df.select(token_key(F.col("k"))).collect()] == ["ann lee", "", "a b c"]


def test_join_key_strips_only_outer_blanks(spark):
    df = spark.createDataFrame([("  Bublece  Deacordam\t",), ("Meade Beaquyx Jr.",), (None,)], "n string")
    got = [r[0] for r in df.select(join_key(F.col("n"))).collect()]
    assert got == ["bublece  deacordam", "meade beaquyx jr.", None]
