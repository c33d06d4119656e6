import random
import re
from collections import Counter

from capwise.llm import host_rules


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen, covered, lines = Counter(runs), set(), Counter()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered.update(range(i, i + 8))
    for line in text.split("\n"):
        lines[line] += bool(re.search("[^\x20\x09-\x0d]", line))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(max(0, n - 1) for n in lines.values()), len(covered))


def test_counts_equal_a_plain_reading(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\n ", "a " * 8, "a " * 9, "x\n x\nx\n\n\n x"]
    for n in (5, 30, 200):
        for _ in range(25):
            line = [rng.choice(["ab", "é#", "日本*", "$", "w\x0bv", "<<"]) for _ in range(rng.randrange(1, 12))]
            texts.append("".join(rng.choice([" ".join(line), rng.choice("abc")]) + rng.choice([" ", "\n", "\r\n"]) for _ in range(n // 4 + 1)))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    got = {r.row.doc_id: r for r in host_rules.judge(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        m, expected = got[i].measured, plain(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == expected, repr(text)
        assert got[i].base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    assert host_rules.judge(docs.limit(0)).count() == 0


def test_a_bad_host_loses_its_good_documents_but_a_small_one_does_not(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [("bad", "spam")] * 90 + [("bad", good)] * 10 + [("small", "spam"), ("small", good)] + [("fine", good)] * 300
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string")
    kept = Counter(r.row.source for r in host_rules.judge(docs, carry=["doc_id", "source"]).where("kept").collect())
    assert kept == {"fine": 300, "small": 1}


def test_hosts_of_one_document_are_not_judged_by_chance(spark):
    counts = lambda rows: spark.createDataFrame([(str(i), n, k, 0, 0, 0) for i, (n, k) in enumerate(rows)],
                                                "host string, n long, " + ", ".join(f"{r} long" for r in host_rules.RULES))
    rejected = lambda rows: host_rules.host_rates(counts(rows)).where("rejected").count()
    assert rejected([(1, int(i % 10 < 3)) for i in range(1000)]) == 0
    rng = random.Random(1)
    assert rejected([(5, sum(rng.random() < 0.3 for _ in range(5))) for _ in range(1000)]) == 0
    # Hosts that truly differ are judged by what they hold.
    assert rejected([(20, 19 if i % 10 < 3 else 1) for i in range(1000)]) == 300
    assert rejected([]) == 0
