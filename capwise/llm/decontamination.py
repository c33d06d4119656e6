"""Find benchmark passages in documents with one Aho-Corasick automaton.

Questions and answers are cut into word windows, normalised, and compiled into
an automaton that reads each text once; hits are mapped back to the original.
The automaton is broadcast, so it holds ``AUTOMATON_BYTES`` of windows at most;
a larger benchmark is dealt into several that read the texts one after another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.session import Scratch

AUTOMATON_BYTES = 20_000_000
#: Bytes of words: 0-9, a-z and all beyond ASCII; A-Z become lower case, the rest blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HITS = "array<struct<first:long,last:long,start:long,stop:long>>"


def windows(items: list[tuple[str, str]], size: int) -> dict[bytes, list[str]]:
    """The items of each normalised window; an item of fewer words, but not none, is one window."""
    found: dict[bytes, list[str]] = {}
    for item, text in items:
        words = (text or "").encode().translate(WORD_BYTES).split()
        for key in {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} - {b""}:
            found.setdefault(key, []).append(item)
    return found


def _scan(patterns: dict[bytes, list[str]]):
    import ahocorasick

    def places(text: bytes, spans: list[tuple[int, int]]) -> list[dict]:
        """Word spans with their code points in the original text."""
        plain, edges, inside = text.translate(WORD_BYTES), [], False
        for i, b in enumerate(plain + b" "):
            if (b != 32) != inside:
                edges.append(i)
                inside = not inside
        point = lambda i: len(text[:i].decode())
        return [{"first": a, "last": b - 1, "start": point(edges[2 * a]), "stop": point(edges[2 * b - 1])} for a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for key, items in patterns.items():
            automaton.add_word(f" {key.decode('latin-1')} ", (key.count(b" ") + 1, items))
        if patterns:
            automaton.make_automaton()
        for batch in batches:
            counts, found, hits = [], [], []
            texts = pc.struct_field(batch.column(0), "text").cast(pa.binary())
            for text, old_items, old in zip(texts, batch.column(2), batch.column(3)):
                text = text.as_py() or b""
                words = text.translate(WORD_BYTES).split()
                line = f" {b' '.join(words).decode('latin-1')} "
                spans, items, at, n = [], set(), 0, 0
                for end, (size, own) in automaton.iter(line) if patterns else ():
                    n += line.count(" ", at, end)
                    at = end
                    items.update(own)
                    while spans and spans[-1][0] >= n - size:
                        spans.pop()
                    if spans and spans[-1][1] >= n - size:
                        spans[-1] = (spans[-1][0], n)
                    else:
                        spans.append((n - size, n))
                counts.append(len(words))
                found.append(sorted(items.union(old_items.as_py())))
                hits.append(old.as_py() + (places(text, spans) if spans else []))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.string())),
                 pa.array(hits, batch.schema.field(3).type)], batch.schema.names)
    return run


def scan(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """(row, n_words, items, hits), one row for each row of ``docs``; ``row`` holds its columns.

    ``benchmark`` has ``item_id`` and ``text``.  ``items`` are the ids, as text,
    of items with a window in the document.  ``hits`` are the stretches covered
    by such windows: first and last word, and code points in the original text.
    Null and empty texts have no words, and an item without words no windows.
    """
    items = benchmark.selectExpr("coalesce(cast(item_id as string), '') as item_id", "coalesce(text, '') as text")
    total = items.agg(F.sum(F.octet_length("text") * size)).first()[0] or 0
    blocks = max(1, math.ceil(total / AUTOMATON_BYTES))
    scratch = Scratch(docs.sparkSession, "decontamination")
    rows = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<string>").alias("items"), F.array().cast(HITS).alias("hits"))
    for block in range(blocks):
        own = items.where(F.pmod(F.hash("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = (scratch.save(rows) if block else rows).mapInArrow(_scan(windows([tuple(r) for r in own], size)), rows.schema)
    return rows


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """``scan`` with n_hit, the words in hits, and contaminated: at least ``percent`` hundredths are hit."""
    # hits of several automata may overlap: count each word from the end of the stretches before it
    counted = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda seen, hit: F.struct(
            (seen["n"] + F.greatest(F.lit(0), hit["last"] + 1 - F.greatest(seen["end"], hit["first"]))).alias("n"),
            F.greatest(seen["end"], hit["last"] + 1).alias("end")), lambda seen: seen["n"])
    return (scan(docs, benchmark, size).withColumn("n_hit", counted)
            .withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {int(percent)} * n_words")))
