import random

from hypothesis import given, settings
from hypothesis import strategies as st

from capwise.functions.similarity import rounded_score, token_sort_similarity


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def brute(a, b):
    n = len(a) + len(b)
    return 0.0 if n == 0 else 200.0 * lcs(a, b) / n


def _scores(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    sim = token_sort_similarity("a", "b")
    return [(r.raw, r.score) for r in df.select(sim.alias("raw"), rounded_score(sim).alias("score")).collect()]


def test_known_scores(spark):
    got = _scores(spark, [("quilfeather tamsin", "quillfeather tamsin"), ("abcdefghijklm", "abcdefghijkxy"),
                          ("abcdefghijklmnopqrs", "abcdefghijklmnopxyz"), ("", ""), ("ann lee", "ann lee")])
    assert [s for _, s in got] == [97, 85, 84, 0, 100]


def test_long_strings_use_the_table_and_agree(spark):
    random.seed(7)
    pairs = [("".join(random.choice("ab c") for _ in range(random.randint(60, 90))),
              "".join(random.choice("abc ") for _ in range(random.randint(60, 90)))) for _ in range(40)]
    for (a, b), (raw, _) in zip(pairs, _scores(spark, pairs)):
        assert abs(raw - brute(a, b)) < 1e-9


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text("abcde ", max_size=30), st.text("abcde ", max_size=30)),
                min_size=1, max_size=20))
def test_equals_plain_lcs(spark, pairs):
    for (a, b), (raw, _) in zip(pairs, _scores(spark, pairs)):
        assert abs(raw - brute(a, b)) < 1e-9
