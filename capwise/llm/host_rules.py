"""Quality rules for documents and for the hosts they come from.

Each text is measured with SQL functions alone.  Rule failures are counted by
host, and a host's rates are shrunk towards those of all hosts by a beta prior
fitted to them, so a host with few documents is not judged by chance.  The
verdict on the host then holds for its documents that pass the rules themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capwise.session import Scratch

WINDOW = 8
BLANKS = r"[\x20\x09-\x0D]+"
#: The rules whose failures count against a host.
RULES = {
    "short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "same_lines": "10 * n_dup_lines > 3 * n_lines",
}
#: A host is rejected when its shrunk failure rate of any rule is above this.
HOST_LIMIT = 0.5
#: Bounds of the prior's weight, in documents.
PRIOR_WEIGHT = (2.0, 1000.0)
#: With more hosts than this, their verdicts are shuffled to the documents instead of broadcast.
BROADCAST_HOSTS = 100_000


def _covered(starts: Column) -> Column:
    """Words covered by windows at the sorted ``starts``."""
    zero = F.lit(0).cast("long")
    return F.aggregate(starts, F.struct(zero.alias("n"), zero.alias("end")), lambda seen, at: F.struct(
        (seen["n"] + WINDOW - F.greatest(zero, seen["end"] - at)).alias("n"), (at + WINDOW).alias("end")), lambda seen: seen["n"])


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``measured`` of counts over the whole text; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    rows = rows.select("row", "text", F.array_remove(F.split("text", BLANKS), "").alias("words"), F.filter(
        F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.select("row", "text", "words", "lines", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    run = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                      lambda i: F.xxhash64(*(F.get("hashes", i + j) for j in range(WINDOW))))
    rows = rows.select("row", "text", "words", "lines", F.when(F.size("words") > WINDOW, run).alias("runs"))
    twice = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.select("row", "text", "words", "lines", F.when(twice, F.array_sort(F.transform(
        "runs", lambda x, i: F.struct(x.alias("x"), i.cast("long").alias("i"))))).alias("sorted"))
    same = lambda i, x: F.coalesce(F.get("sorted", i)["x"] == x, F.lit(False))
    again = F.array_sort(F.transform(F.filter("sorted", lambda p, i: same(i - 1, p["x"]) | same(i + 1, p["x"])), lambda p: p["i"]))
    return rows.select("row", F.struct(
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(again), F.lit(0).cast("long")).alias("n_repeat_words")).alias("measured"))


def host_rates(counts: DataFrame) -> DataFrame:
    """(host, n, rates, rejected) from (host, n, <rule> ...): each rule's shrunk failure rate.

    The prior has the mean rate m of all documents.  Its weight w explains how far the
    hosts' own rates differ beyond chance (method of moments): over hosts of n documents,
    N in all, the expected sum of n * (rate - m)^2 is m * (1 - m) * (hosts + (N - hosts) / (1 + w)).
    """
    total = counts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), *(F.sum(r).alias(r) for r in RULES)).first()
    mean = {r: (total[r] or 0) / (total["n"] or 1) for r in RULES}
    spread = counts.agg(*(F.sum(F.col("n") * F.pow(F.col(r) / F.col("n") - F.lit(mean[r]), 2)).alias(r) for r in RULES)).first()
    rates = {}
    for r, m in mean.items():
        beyond = (spread[r] or 0) - m * (1 - m) * total["hosts"]
        most = m * (1 - m) * ((total["n"] or 0) - total["hosts"])
        weight = min(max(most / beyond - 1, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1]) if beyond > 1e-9 else PRIOR_WEIGHT[1]
        rates[r] = (F.col(r) + m * weight) / (F.col("n") + weight)
    return counts.select("host", "n", F.struct(*(c.alias(r) for r, c in rates.items())).alias("rates"),
                         (F.greatest(*rates.values()) > HOST_LIMIT).alias("rejected"))


def judge(docs: DataFrame, host: str = "source", carry: list[str] = ["doc_id"]) -> DataFrame:
    """(row, measured, rates, base_failed, kept), one row for each row of ``docs``.

    ``row`` holds the ``carry`` columns.  A document fails by itself if it is
    short or repetitive; it is kept if it doesn't and its host isn't rejected.
    Documents without a host share one.
    """
    frame = docs.select(*{*carry, host, "text"})
    rows = measure(frame).select(
        F.struct(*(F.col("row")[c].alias(c) for c in carry)).alias("row"), "measured",
        F.coalesce(F.col("row")[host].cast("string"), F.lit("")).alias("host"))
    scratch = Scratch(docs.sparkSession, "host-rules")
    rows = scratch.save(rows)
    flat = rows.select("host", "measured.*")
    counts = flat.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.expr(rule)).alias(r) for r, rule in RULES.items()))
    counts = scratch.save(counts)
    rates = host_rates(counts)
    if counts.count() <= BROADCAST_HOSTS:
        rates = F.broadcast(rates)
    failed = F.expr(" or ".join(f"({RULES[r].replace('n_', 'measured.n_')})" for r in ("short", "repetitive")))
    return (rows.join(rates, "host").withColumn("base_failed", failed)
            .select("row", "measured", "rates", "base_failed", (~F.col("base_failed") & ~F.col("rejected")).alias("kept")))
