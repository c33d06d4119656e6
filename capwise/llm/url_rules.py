"""Allow and block urls by wildcard rules, all simulated at once.

Every pattern is a run of bits in one multiword mask (extended Shift-And): bit j
says that the text so far matches the pattern's first j characters.  A step
shifts all patterns by one character, and wildcards keep their bit.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``host/path``: fits the host and its subdomains where the path starts with ``/path``."""
    text: str
    verdict: str


class Automaton:
    """Patterns over bytes: ``**`` is any run, ``*`` any run without a slash."""

    def __init__(self, patterns: list[str]):
        shift, loop, start, final = [set() for _ in range(256)], [set() for _ in range(256)], [], []
        bit = 0
        for pattern in patterns:
            start.append(bit)
            for part in re.findall(rb"\*\*|\*|[^*]+", pattern.encode()):
                if part[0] == 42:
                    for b in range(256):
                        if b != 47 or len(part) == 2:
                            loop[b].add(bit)
                    continue
                for b in part:
                    bit += 1
                    shift[b].add(bit)
            final.append(bit)
            bit += 1
        self.words = (bit + 63) // 64
        self.shift, self.loop = (np.stack([self._mask(s) for s in m]) for m in (shift, loop))
        self.start, self.final = self._mask(set(start)), final

    def _mask(self, bits: set[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for b in bits:
            out[b // 64] |= np.uint64(1 << b % 64)
        return out

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Which pattern matches which whole text."""
        sizes = np.array([len(t) for t in texts])
        order = np.argsort(-sizes, kind="stable")
        data, begin = np.frombuffer(b"".join(texts), np.uint8), (np.cumsum(sizes) - sizes)[order]
        state = np.tile(self.start, (len(texts), 1))
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        for t, n in enumerate(active):
            old, read = state[:n], data[begin[:n] + t]
            new = old << np.uint64(1)
            new[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:n] = new & self.shift[read] | old & self.loop[read]
        out = np.empty((len(texts), len(self.final)), bool)
        out[order] = np.stack([state[:, b // 64] >> np.uint64(b % 64) & np.uint64(1) for b in self.final], 1).astype(bool)
        return out


def _judge(rules: list[Rule], blocked: list[str]):
    ranked = sorted(rules, key=lambda r: -len(r.text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton([f"*.{r.text}**" for r in ranked] + blocked)
        names = np.array([r.text for r in ranked] + [None], object)
        verdicts = np.array([r.verdict for r in ranked] + [None], object)
        for batch in batches:
            urls = [f".{h}{p}".encode() for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            found = automaton.matches(urls)
            fits = np.concatenate((found[:, :len(ranked)], np.ones((len(urls), 1), bool)), 1).argmax(1)
            other = np.where(found[:, len(ranked):].any(1), "block", "allow")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[fits], pa.string()),
                 pa.array(np.where(fits < len(ranked), verdicts[fits], other), pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])
    return run


def judge(pages: DataFrame, rules: list[Rule], blocked: list[str]) -> DataFrame:
    """(page_id, host, path, rule, verdict), one row for each row of ``pages``.

    The longest fitting rule decides.  Where none fits, a url is blocked if any
    of the ``blocked`` patterns matches all of ``.host/path``, and else allowed.
    Hosts are lower-cased (A-Z), queries and fragments ignored.  A null url, or
    one without ``://``, has an empty host and path.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    return (pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"))
        .mapInArrow(_judge(rules, blocked), "page_id long, host string, path string, rule string, verdict string"))
