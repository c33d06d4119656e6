import random

import numpy as np
import pytest

from capwise.llm import jaccard


def sets(text, words):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    parts = [w for w in low.split(" ") if w]
    if len(parts) < words:
        return {tuple(parts)} if parts else set()
    return {tuple(parts[i:i + words]) for i in range(len(parts) - words + 1)}


def plain(rows, words, percent):
    """Compare all pairs; labels fall to the least id until nothing changes."""
    own = {d: sets(t, words) for d, t in rows}
    label = {d: d for d in own}
    pairs = [(a, b) for a in own for b in own if a < b and own[a] and own[b]
             and 100 * len(own[a] & own[b]) >= percent * len(own[a] | own[b])]
    for _ in own:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((d, len(own[d]), label[d]) for d in own)


def made_up_rows(seed, n=150):
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "the", "a", "É", "é", "x\ty"]) if rng.random() < .2 else f"w{rng.randrange(300)}"
    bases = [[word() for _ in range(size)] for size in (1, 2, 3, 9, 30, 60, 150, 400)]
    rows = []
    for doc in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(1 + len(words) // 15)):
            words[rng.randrange(len(words))] = word()
        rows.append((doc, " ".join(words[:len(words) - rng.randrange(1 + len(words) // 12)])))
    return rows + [(n, None), (n + 1, ""), (n + 2, " \n "), (n + 3, rows[0][1])]


@pytest.mark.parametrize("seed,words,percent,block", [(1, 3, 90, 10 ** 6), (2, 5, 80, 10 ** 6), (3, 3, 90, 700), (4, 2, 60, 2000)])
def test_equals_comparing_all_pairs(spark, monkeypatch, seed, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, key int").repartition(5)
    assert sorted(map(tuple, jaccard.near_duplicates(docs, words, percent).collect())) == plain(rows, words, percent)


def test_keys_are_joined_in_shares(spark, monkeypatch):
    """Each join holds a share of the keys, and together they find every link."""
    rows, joined = made_up_rows(5), []
    save = jaccard.Scratch.save

    def counted(self, df):
        saved = save(self, df)
        if df.columns == ["src", "dst"]:
            joined.append(saved.count())
        return saved

    monkeypatch.setattr(jaccard.Scratch, "save", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, jaccard.near_duplicates(docs, 3, 90).collect())) == plain(rows, 3, 90)
    *shares, together = joined
    assert len(shares) > 1 and all(shares) and max(shares) < together


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, "A B c d")],
                                 "doc_id long, text string")
    got = sorted((tuple(r) for r in jaccard.near_duplicates(docs, 3, 90).collect()), key=str)
    assert got == [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None), (None, 2, None)]
    assert jaccard.near_duplicates(docs.limit(0), 3, 90).count() == 0


def test_linked_sets_share_a_sketch_word():
    rng = np.random.default_rng(3)
    for percent in (60, 80, 90):
        for size in (1, 4, 5, 9, 10, 19, 57, 300, 2000):
            for _ in range(40):
                base = rng.integers(1, 2 ** 63, size, np.uint64)
                gone = rng.integers(0, size * (100 - percent) // 100 + 1)
                more = rng.integers(0, int((size - gone) * 100 / percent + 1e-9) - size + 1)
                rest = np.concatenate((base[gone:], rng.integers(1, 2 ** 63, more, np.uint64)))
                own = np.repeat([0, 1], [size, len(rest)])
                number, key = jaccard.sketch_keys(own, np.concatenate((base, rest)), np.array([size, len(rest)]), percent)
                assert set(key[number == 0]) & set(key[number == 1])
