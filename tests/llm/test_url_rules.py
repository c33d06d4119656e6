import random
import re

from capwise.llm.url_rules import Automaton, Rule, judge


def test_automaton_equals_regular_expressions():
    rng = random.Random(4)
    patterns = ["**", "*", "", "a", "*.b.a/**", "**ab**", "a*b**/a", "***b", "/**/"] + [
        "".join(rng.choice(["a", "b", "/", ".", "*", "**"]) for _ in range(rng.randrange(1, 30))) for _ in range(60)]
    texts = ["", "/", "a/b" * 50] + ["".join(rng.choice("ab/.") for _ in range(rng.randrange(12))) for _ in range(400)]
    found = Automaton(patterns).matches([t.encode() for t in texts])
    for j, pattern in enumerate(patterns):
        rule = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|\*|[^*]+", pattern)))
        for i, text in enumerate(texts):
            assert found[i, j] == bool(rule.fullmatch(text)), (pattern, text)


def test_the_longest_rule_wins(spark):
    rules = [Rule("org/", "allow"), Rule("example.org/es/", "block"), Rule("example.org/e", "allow")]
    urls = {"http://Example.ORG/es/1?x=/": ("example.org", "/es/1", "example.org/es/", "block"),
            "https://a.example.org/en#t": ("a.example.org", "/en", "example.org/e", "allow"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://example.org": ("example.org", "", None, "allow"),
            "file:///x.org/spam": ("", "/x.org/spam", None, "block"),
            "http://spam.org/spam": ("spam.org", "/spam", "org/", "allow"),
            "x://é.net:80/ü?a://b.org/": ("é.net:80", "/ü", None, "allow"),
            "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge(pages, rules, ["**spam**"]).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge(pages.limit(0), rules, []).count() == 0
