import random
import re

import pytest

from capwise.llm import decontamination as D

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, size):
    own = {i: words_of(t) for i, t in items}
    cuts = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} - {()} for i, w in own.items()}
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, keys in cuts.items():
            for key in keys:
                for k in range(len(words) - len(key) + 1):
                    if tuple(words[k:k + len(key)]) == key:
                        hit.update(range(k, k + len(key)))
                        found.add(str(item))
        out.append((doc, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return sorted(out)


@pytest.mark.parametrize("limit", [10 ** 7, 400])
def test_equals_a_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr(D, "AUTOMATON_BYTES", limit)
    rng = random.Random(8)
    word = lambda: rng.choice(["A", "b", "é", "7", "ccc", "Ñu", "x"])
    items = [(i, " ".join(word() for _ in range(rng.randrange(12)))) for i in range(12)] + [(99, None), (98, "?!"), (97, "b")]
    docs = []
    for doc in range(60):
        text = [word() for _ in range(rng.randrange(60))]
        if doc % 3 == 0:
            text[5:5] = items[doc % 12][1].split(" ")
        docs.append((doc, "".join(w + rng.choice([" ", ", ", "-", "\n"]) for w in text)))
    docs += [(60, None), (61, ""), (62, "...")]
    frame = spark.createDataFrame([(d, t, 5) for d, t in docs], "doc_id long, text string, hits int")
    got = D.contamination(frame, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert sorted((r.row.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == plain(docs, items, 5)


def test_hits_point_into_the_original_text(spark):
    text = "Élan: — The QUICK, brown (fox) jumps!"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    item = spark.createDataFrame([("q", "the quick brown fox")], "item_id string, text string")
    hit, = D.scan(docs, item).first()["hits"]
    assert text[hit.start:hit.stop] == "The QUICK, brown (fox" and (hit.first, hit.last) == (2, 5)
    assert D.contamination(docs, item.limit(0)).first().contaminated is False
    assert D.contamination(docs.limit(0), item).count() == 0
