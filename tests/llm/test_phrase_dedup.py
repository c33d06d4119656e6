import hashlib
import random

import pytest

from capwise.llm import phrase_dedup

SPACE = " \t\n\x0b\x0c\r"


def words_of(text):
    for c in SPACE:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def plain(rows, window):
    """Every window in order of (doc, start); a later one equal to an earlier one removes its words."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = words_of(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def made_up_rows(seed, n=60):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "b", "é", "ß", " x", "long" * 30, "z.", " ", "日本"] + [f"w{i}" for i in range(30)]
    passage = [rng.choice(vocabulary) for _ in range(25)]
    rows = []
    for doc in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 40))]
        if doc % 2:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(4):]
        if doc % 7 == 0:
            words = ["same"] * rng.randrange(30)
        rows.append((doc, "".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in words)))
    return rows + [(n, None), (n + 1, ""), (n + 2, rows[1][1]), (n + 3, rows[1][1])]


@pytest.mark.parametrize("seed,window,buckets", [(1, 20, 3), (2, 5, 7), (3, 1, 2)])
def test_equals_a_plain_scan(spark, monkeypatch, seed, window, buckets):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, tag int").repartition(4)
    got = phrase_dedup.without_repeats(docs, window, buckets).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == plain(rows, window)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"v{i}" for i in range(30))
    rows = [(5, text), (5, text), (None, text), (6, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in phrase_dedup.without_repeats(docs).collect()}
    assert got == {(None, 30, 0, text), (5, 30, 30, ""), (6, 31, 30, "end")}
    assert phrase_dedup.without_repeats(docs.limit(0)).count() == 0


def test_bucket_keeps_firsts_across_settling(spark, monkeypatch):
    import numpy as np
    held = [(np.array([3, 3, 9], np.uint64), np.array([1, 1, 1], np.uint64), np.array([4, 2, 1]), np.array([0, 0, 0]),
             np.array([0, 5, 7]))]
    first, spans = phrase_dedup._settle(held, 2)
    assert sorted(zip(*(x.tolist() for x in first))) == [(3, 1, 2, 0, 5), (9, 1, 1, 0, 7)]
    assert [x.tolist() for x in spans] == [[4], [0], [0], [2]]
