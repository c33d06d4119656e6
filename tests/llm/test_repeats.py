import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from capwise.llm import repeats


def plain(rows, length):
    """Count every window of every text; a byte goes if a window over it occurs twice."""
    texts = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for doc, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(text) else 0
        out.append((doc, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows(seed, letters):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passage, base = text(90), text(300)
    rows = []
    for doc in range(50):
        body = text(rng.randrange(120))
        if doc % 3 == 0:
            body = body[:20] + passage[rng.randrange(20):] + body[20:]
        if doc % 5 == 0:
            at = rng.randrange(300)
            body = base[:at] + text(2) + base[at:]
        if doc % 11 == 0:
            body = (text(3) or "ab") * rng.randrange(60)
        rows.append((doc, body))
    return rows + [(50, None), (51, ""), (52, rows[5][1]), (53, rows[5][1])]


@pytest.mark.parametrize("seed,length,buckets,letters", [
    (1, 40, 3, "abcdefghij é日"), (2, 24, 5, "ab"), (3, 10, 2, "abc\n"), (4, 60, 1, "abcdefghijklmnopq")])
def test_equals_counting_every_window(spark, seed, length, buckets, letters):
    rows = made_up_rows(seed, letters)
    docs = spark.createDataFrame([(t, d, 1) for d, t in rows], "text string, doc_id long, size int").repartition(3)
    got = repeats.without_repeats(docs, length, buckets).drop("kept").collect()
    assert sorted(map(tuple, got)) == plain(rows, length)


def test_repeated_rows_empty_tables_and_nulls(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()} == {(1, 0, 0), (None, 0, 0)}
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_suffix_array_and_intervals():
    data = np.frombuffer(b"mississippi mississippi", np.uint8)
    order, ranks = repeats.suffix_array(data)
    text = data.tobytes()
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    near = repeats.common_prefixes(data, ranks, order[:-1], order[1:])
    for a, b, n in zip(order, order[1:], near):
        assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]
    assert list(repeats.intervals([2, 5, 5, 1, 3], 2)) == [(1, 3, 5), (0, 3, 2), (4, 5, 3)]


def test_strings_that_end_in_a_shared_passage():
    rng = random.Random(7)
    text = lambda n: bytes(rng.choice(b"ab \x00\xff") for _ in range(n))
    for length in (3, 40):
        for _ in range(30):
            passage = text(2 * length)
            strings = list({text(rng.randrange(4)) + passage[rng.randrange(length):rng.randrange(length, 2 * length + 1)]
                            + text(rng.choice((0, 0, 2))) for _ in range(12)})
            seen = Counter(s[i:i + length] for s in strings for i in range(len(s) - length + 1))
            expected = {(k, i + j) for k, s in enumerate(strings) for i in range(len(s) - length + 1)
                        if seen[s[i:i + length]] > 1 for j in range(length)}
            found = zip(*repeats.Repeats(strings, length).covered())
            assert {(k, i) for k, a, b in found for i in range(a, b)} == expected


def test_documents_that_end_in_a_shared_passage(spark):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choice("ab ") for _ in range(n))
    passage = text(120)
    rows = [(i, text(9) + passage[:rng.randrange(40, 121)] + (text(20) if i % 3 == 0 else "")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = repeats.without_repeats(docs, 40, 1).drop("kept").collect()
    assert sorted(map(tuple, got)) == plain(rows, 40)


def test_groups_hold_every_occurrence(spark):
    shared = "".join(chr(97 + i * 7 % 26) for i in range(26)) + "0123456789"
    docs = spark.createDataFrame([(i, f"{'xyz'[i]}{i}" * 4 + shared + f"{'uvw'[i]}{i}" * 4) for i in range(3)], "doc_id long, text string")
    rows = repeats.repeat_groups(docs, 30).collect()
    whole = [r for r in rows if r.length == len(shared)]
    spans = {}
    for r in rows:
        spans.setdefault(r.doc_id, []).append((r.start, r.stop))
    assert {d: (min(s)[0], max(e for _, e in s)) for d, s in spans.items()} == {i: (8, 8 + len(shared)) for i in range(3)}
    for repeat in {r.repeat for r in rows}:
        assert {r.doc_id for r in rows if r.repeat == repeat} == {0, 1, 2}


def test_groups_hold_every_copy_of_a_string(spark):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    shared = text(36)
    whole = text(20) + shared + text(20)
    docs = spark.createDataFrame([(0, whole), (1, whole), (2, text(9) + shared + text(9))], "doc_id long, text string").coalesce(1)
    rows = repeats.repeat_groups(docs, 30).collect()
    assert len(rows) == len(set(rows))
    groups = {}
    for r in rows:
        groups.setdefault(r.repeat, set()).add(r.doc_id)
    assert {0, 1, 2} in groups.values() and all(docs in ({0, 1}, {0, 1, 2}) for docs in groups.values())


def test_a_long_passage_is_one_group(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    passage, other = text(1500), text(700)
    rows = [(i, f"{text(299 + i)}{i}{passage}{i}{text(300)}") for i in range(3)] + [(3, f"{other}!{text(48)}?{other}"), (4, text(2000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.length, r.doc_id, r.start, r.stop) for r in repeats.repeat_groups(docs).collect())
    assert got == [(700, 3, 0, 700), (700, 3, 750, 1450), *((1500, i, 300 + i, 1800 + i) for i in range(3))]
