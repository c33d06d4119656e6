"""Find secrets in texts with SQL functions alone.

Three patterns find passwords in assignments, access keys and long hex strings.
Further candidates are long runs of key characters.  A window slides over each,
and its Shannon entropy follows from character counts that change by one
character in and one out; each character class has its own threshold.  Runs on
the allow-list, such as UUIDs and placeholders, and names made of words are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: (pattern, group that must be long, its least length).
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
CANDIDATE = r"[A-Za-z0-9+/_=-]{24,}"
WINDOW = 24
#: Words and numbers joined by separators, as in the names of pages; a part is too short to be a key of its own.
WORDS = r"[/_=+-]*(([0-9]{0,4}[A-Za-z]{1,15}[0-9]{0,4}|[0-9]+)([/_=+-]+|$))++$"
#: Character class: (pattern of the whole run, bits of entropy that a window must reach).
#: 99 of 100 random keys of WINDOW characters of base 36 or base 32 reach the bits of "lower" and "upper".
CLASSES = {"hex": (r"^[0-9A-Fa-f-]+$", 3.2), "key": (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$", 4.0),
           "lower": (rf"^(?=.*[0-9])(?=.*[a-z])(?!{WORDS})[^A-Z]+$", 3.6),
           "upper": (rf"^(?=.*[0-9])(?=.*[A-Z])(?!{WORDS})[^a-z]+$", 3.5)}
#: Runs that look random and are no secrets: UUIDs, dates and numbers, placeholders, one character repeated, paths.
ALLOWED = (r"^[/_=+-]?[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}[/_=+-]?$|^[0-9_/+=-]+$|(?i:example|placeholder|changeme|xxxx)"
           r"|(.)\1{7}|^(/?[A-Za-z_-]+[0-9]{0,4}/)++([A-Za-z_-]+[0-9]{0,4})?$")
#: A word in a name of mixed case.
WORD = r"[A-Za-z](?=[a-z]{0,15}[aeiouy])[a-z]{3,16}"
#: Counts up to WINDOW that one long holds, and their width.
COUNT_BITS, COUNTS_A_LONG = 5, 12
SPAN = "array<struct<start:long,rank:int,kind:string,stop:long,text:string>>"


def _matches(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of a pattern's matches: the texts between them give their places."""
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["0"])
        stop = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        stop.cast("long").alias("stop"), part["1"].alias("text"))
        fits = F.coalesce(F.length(part["2"]) >= least, F.lit(False))
        return F.struct(stop.cast("long").alias("at"), F.when(fits, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    spans = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def window_entropy(run: Column) -> Column:
    """The highest entropy, in bits a character, of any WINDOW characters of an ASCII string.

    With counts c the entropy is log2(WINDOW) - sum(c log2 c) / WINDOW.  The run is
    split into character codes once.  Each step lets one character out of the window
    (a negative code) or in, and so changes one count; the counts are packed in a few
    longs.  Time grows with the length of the run.
    """
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), codes)
    moves = F.flatten(F.zip_with(F.slice(leaving, 1, F.length(run)), codes, lambda out, new: F.array(-out, new)))
    weight = lambda c: c * math.log2(c) if c else 0.0
    gain = F.array(*(F.lit(weight(c + 1) - weight(c)) for c in range(WINDOW)))

    def step(seen: Column, move: Column) -> Column:
        place = F.abs(move) % COUNTS_A_LONG * COUNT_BITS
        at = F.floor(F.abs(move) / COUNTS_A_LONG)
        count = F.call_function("shiftright", F.get(seen["counts"], at), place).bitwiseAND(F.lit(2 ** COUNT_BITS - 1))
        one = F.call_function("shiftleft", F.signum(move).cast("long"), place)
        return F.struct(
            F.transform(seen["counts"], lambda packed, i: F.when(i == at, packed + one).otherwise(packed)).alias("counts"),
            F.when(move > 0, seen["sum"] + F.get(gain, count)).when(move < 0, seen["sum"] - F.get(gain, count - 1))
            .otherwise(seen["sum"]).alias("sum"),
            F.when(move < 0, F.least(seen["least"], seen["sum"])).otherwise(seen["least"]).alias("least"))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), 128 // COUNTS_A_LONG + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    entropy = F.aggregate(moves, start, step, lambda seen: math.log2(WINDOW) - F.least(seen["least"], seen["sum"]) / WINDOW)
    return F.when(F.length(run) >= WINDOW, entropy).otherwise(F.lit(0.0))


def reads_as_words(run: Column) -> Column:
    """Whether half of the letters and digits stand in words, as in ``getUserProfileById``: four letters or more with a vowel."""
    words = F.regexp_extract_all(run, F.lit(WORD), F.lit(0))
    return 2 * F.length(F.array_join(words, "")) >= F.length(F.regexp_replace(run, "[/_=+-]", ""))


def _uncovered(run: Column, base: Column) -> Column:
    """The parts of a run, of WINDOW characters at least, that no span of ``base`` covers."""
    def part(seen: Column, stop: Column) -> Column:
        start = seen["at"]
        text = F.substring(run["text"], (start - run["start"] + 1).cast("int"), (stop - start).cast("int"))
        span = F.struct(start.alias("start"), run["rank"].alias("rank"), run["kind"].alias("kind"), stop.alias("stop"), text.alias("text"))
        return F.when(stop - start >= WINDOW, F.array_append(seen["parts"], span)).otherwise(seen["parts"])

    def step(seen: Column, span: Column) -> Column:
        return F.struct(F.greatest(seen["at"], span["stop"]).alias("at"), part(seen, span["start"]).alias("parts"))

    over = F.filter(base, lambda b: (b["start"] < run["stop"]) & (run["start"] < b["stop"]))
    start = F.struct(run["start"].alias("at"), F.array().cast(SPAN).alias("parts"))
    return F.aggregate(over, start, step, lambda seen: part(seen, run["stop"]))


def find(docs: DataFrame) -> DataFrame:
    """(row, base, spans), one row for each row of ``docs``; ``row`` holds its columns.

    ``base`` are the patterns' matches, ``spans`` also what no match
    covers of runs of high entropy; both are sorted by start, then in the order of
    the kinds.
    Offsets are code points, ends exclusive.  A null text has no spans.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"))
    found = [_matches(text, *spec, kind, rank) for rank, (kind, spec) in enumerate(KINDS.items())]
    runs = _matches(text, CANDIDATE, 0, WINDOW, "entropy", len(KINDS))
    rows = rows.select("row", F.array_sort(F.concat(*found)).alias("base"), runs.alias("runs"))
    free = F.filter(F.flatten(F.transform("runs", lambda s: _uncovered(s, F.col("base")))),
                    lambda s: s["text"].rlike("[0-9]") & ~s["text"].rlike(ALLOWED) & ~reads_as_words(s["text"]))
    high = lambda s: F.least(*(F.when(s["text"].rlike(p), bits) for p, bits in CLASSES.values())) <= window_entropy(s["text"])
    return rows.select("row", "base", F.array_sort(F.concat("base", F.filter(free, high))).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: Column, spans: str, mark: str = "[secret]") -> Column:
    """``text`` with a mark in place of each secret; overlapping spans get one mark."""
    def add(seen: Column, span: Column) -> Column:
        gap = F.substring(text, (seen["end"] + 1).cast("int"), F.greatest(span["start"] - seen["end"], F.lit(0)).cast("int"))
        apart = (span["start"] >= seen["end"])
        return F.struct(F.when(apart, F.concat(seen["out"], gap, F.lit(mark))).otherwise(seen["out"]).alias("out"),
                        F.greatest(seen["end"], span["stop"]).alias("end"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("end"))
    whole = F.aggregate(spans, start, add, lambda seen: F.concat(
        seen["out"], F.substring(text, (seen["end"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
