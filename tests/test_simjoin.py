import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from capwise.functions.names import token_key
from capwise.operators.simjoin import best_in_blocks, best_match, candidate_keys, matching_pairs, near_match, similar_pairs
from capwise.plans.linking import _keys
from capwise.sources.tables import Tables
from tests.test_similarity import brute


def _tok(k):
    return " ".join(sorted(k.split(" "))) if k else ""


def _frame(spark, keys, extra=None):
    rows = [(k,) for k in keys]
    df = spark.createDataFrame(rows, "key string")
    return df.withColumn("tok", token_key(F.col("key")))


def _names(rng, n):
    syll = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi", "qu", "ze", "ar", "el"]
    out = set()
    while len(out) < n:
        out.add(" ".join("".join(rng.choice(syll) for _ in range(rng.randint(1, 3)))
                         for _ in range(rng.randint(1, 3))))
    return sorted(out)


def _expected(left, right):
    exp = {}
    for a in left:
        best = min(right, key=lambda b: (-brute(_tok(a), _tok(b)), b))
        exp[a] = (best, brute(_tok(a), _tok(best)))
    return exp


def test_best_match_equals_exhaustive(spark):
    rng = random.Random(3)
    right = _names(rng, 80)
    left = _names(rng, 40) + ["", "zzzz", right[0][::-1]]
    got = {r.l_key: (r.r_key, r.raw) for r in best_match(_frame(spark, left), _frame(spark, right)).collect()}
    exp = _expected(left, right)
    assert set(got) == set(left)
    for a in left:
        assert got[a][0] == exp[a][0] and abs(got[a][1] - exp[a][1]) < 1e-9, a


def test_ties_go_to_smallest_key(spark):
    got = best_match(_frame(spark, ["maria stonec"]), _frame(spark, ["maria stoneb", "maria stonea"])).collect()
    assert [(r.r_key, round(r.raw)) for r in got] == [("maria stonea", 92)]


def test_word_order_scores_100(spark):
    got = best_match(_frame(spark, ["ann lee"]), _frame(spark, ["lee ann", "anne leigh"])).collect()
    assert [(r.r_key, r.raw) for r in got] == [("lee ann", 100.0)]


def test_empty_right_gives_no_rows(spark):
    assert best_match(_frame(spark, ["a b"]), _frame(spark, []).limit(0)).count() == 0


def test_partitioned_match_stays_in_group(spark):
    left = spark.createDataFrame([(1, "ann lee"), (2, "ann lee")], "g int, key string") \
        .withColumn("tok", token_key(F.col("key")))
    right = spark.createDataFrame([(1, "anne lee"), (2, "bob ray")], "g int, key string") \
        .withColumn("tok", token_key(F.col("key")))
    got = sorted((r.g, r.r_key) for r in best_match(left, right, by=["g"]).collect())
    assert got == [(1, "anne lee"), (2, "bob ray")]


def test_similar_pairs_equal_all_pairs(spark):
    rng = random.Random(11)
    keys = _names(rng, 120)
    base = keys[:30]
    keys += [k + "x" for k in base] + [k[:-1] for k in base if len(k) > 4]
    keys = sorted(set(keys))
    got = {(r.key_a, r.key_b) for r in similar_pairs(_frame(spark, keys), 0.845).collect()}
    exp = {(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if brute(_tok(a), _tok(b)) >= 84.5 - 1e-9}
    assert got == exp


def test_many_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("capwise.operators.simjoin.BLOCK_KEYS", 7)
    rng = random.Random(5)
    right = _names(rng, 60)
    left = _names(rng, 25) + ["", right[3], right[7] + "a"]
    got = {r.l_key: (r.r_key, r.raw) for r in best_match(_frame(spark, left), _frame(spark, right)).collect()}
    exp = _expected(left, right)
    assert set(got) == set(left)
    for a in left:
        assert got[a][0] == exp[a][0] and abs(got[a][1] - exp[a][1]) < 1e-9, a


@pytest.mark.parametrize("tau", [0.7, 0.8, 0.9, 1.0])
def test_pieces_lose_no_pair(spark, tau):
    """Keys of few letters and many lengths, each with copies edited at both ends and in the middle."""
    rng = random.Random(17)
    keys = set()
    for _ in range(60):
        key = "".join(rng.choice("abc") for _ in range(rng.randint(1, 24)))
        for _ in range(4):
            keys.add(key)
            at = rng.randint(0, len(key))
            key = key[:at] + rng.choice(["", "a", "bc"]) + key[at + rng.randint(0, 2):] or "a"
    keys = sorted(keys)
    got = {(r.key_a, r.key_b) for r in similar_pairs(_frame(spark, keys), tau).collect()}
    assert got == {(a, b) for i, a in enumerate(keys) for b in keys[i + 1:]
                   if brute(a, b) >= 100 * tau - 1e-9}


def test_low_thresholds_are_refused(spark):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(_frame(spark, ["ann lee"]), 0.5)


def test_the_join_makes_few_rows(spark, data_dir):
    """Under a tenth of all pairs of unmatched contract names and player names."""
    root = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, root)
    players = _keys(t.player_weeks(), "player_display_name").cache()
    missing = _keys(t.contract_terms(), "player_name").join(players, "key", "left_anti").cache()
    rows = candidate_keys(missing, players, 0.845).count()
    assert 0 < rows < missing.count() * players.count() / 10


def test_the_search_compares_few_pairs(spark, data_dir):
    """Distant names too: under a tenth of all pairs are compared, and the best partners are the same."""
    t = Tables(spark, os.path.join(data_dir, "sf0.1"))
    players = _keys(t.player_weeks(), "player_display_name").cache()
    missing = _keys(t.contract_terms(), "player_name").join(players, "key", "left_anti").cache()
    near = near_match(missing, players).select(F.col("l_key").alias("key"))
    distant = missing.join(near, "key", "left_anti").cache()
    found = {r.l_key: r for r in best_in_blocks(distant, players).collect()}
    assert len(found) == distant.count() > 100
    assert sum(r.compared for r in found.values()) < missing.count() * players.count() / 10
    right = [r.key for r in players.collect()]
    for key in sorted(found)[:40]:
        best = min((-brute(_tok(key), _tok(b)), b) for b in right)
        assert (found[key].best.r_key, round(found[key].best.neg, 9)) == (best[1], round(best[0], 9))


def test_names_of_the_same_syllables_make_few_candidates(spark):
    """Shared pieces alone would join a good part of all pairs."""
    frame = _frame(spark, _names(random.Random(23), 400))
    candidates = candidate_keys(frame, frame, 0.845)
    assert candidates.where("l_key != r_key").select("l_key", "r_key").distinct().count() < 400 * 400 / 100
    assert "BroadcastHashJoin" not in candidates._jdf.queryExecution().executedPlan().toString()


def test_the_join_drops_names_of_other_letters(spark):
    """Two letters exchanged are two edits for Levenshtein, but four insertions and deletions."""
    keys = ["abcdefgh", "abcdefxy", "abcdefg"]
    frame = _frame(spark, keys)
    pairs = {(r.l_key, r.r_key) for r in candidate_keys(frame, frame, 0.845, self_join=True).collect()}
    assert pairs == {("abcdefg", "abcdefgh")}


def test_similarity_is_not_computed_in_the_join(spark):
    frame = _frame(spark, ["ann lee", "ann leed", "bob ray"])
    pairs = matching_pairs(frame, frame, 0.845, self_join=True)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [(r.l_key, r.r_key) for r in pairs.collect()] == [("ann lee", "ann leed")]


def test_only_partners_close_enough(spark):
    left, right = _frame(spark, ["ann lee", "bob ray", "zzz"]), _frame(spark, ["ann leed", "bo raymonde"])
    names = lambda at_least: {r.l_key for r in best_match(left, right, at_least=at_least).collect()}
    assert (names(0.85), names(0.6), names(0)) == ({"ann lee"}, {"ann lee", "bob ray"}, {"ann lee", "bob ray", "zzz"})


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text("abcde ", min_size=0, max_size=12), min_size=1, max_size=12, unique=True),
       st.lists(st.text("abcde ", min_size=0, max_size=12), min_size=1, max_size=12, unique=True))
def test_best_match_property(spark, left, right):
    # Keys are used as given (already single-spaced, like name keys).
    left = sorted({" ".join(k.split()) for k in left})
    right = sorted({" ".join(k.split()) for k in right})
    got = {r.l_key: (r.r_key, r.raw) for r in best_match(_frame(spark, left), _frame(spark, right)).collect()}
    exp = _expected(left, right)
    assert set(got) == set(left)
    for a in left:
        assert got[a][0] == exp[a][0] and abs(got[a][1] - exp[a][1]) < 1e-9, a
