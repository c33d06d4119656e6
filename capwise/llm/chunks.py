"""Numpy helpers for text inside Arrow tasks: chunks, word hashes, minimisers.

Work in a task goes over chunks of a few MB, so memory does not follow the size
of a partition.  A document is known by ``(doc_id, tag)``, the tag being a hash
of its text; equal rows are one document, and a null id counts as the smallest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.session import Scratch

NULL_ID = -2 ** 63
CHUNK_BYTES = 4_000_000
#: For passes that only count: their arrays then fit the processor's cache.
COUNT_BYTES = 1_000_000
#: Text whose windows one task compares.
BUCKET_BYTES = 64_000_000
ZSTD = pa.Codec("zstd", compression_level=3)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def buckets_for(docs: DataFrame) -> int:
    """Buckets of about BUCKET_BYTES of text each, as a task holds a whole one; no fewer than Spark's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def tagged(docs: DataFrame) -> DataFrame:
    """(doc_id, tag, text) with a null id as NULL_ID and a null text as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                       F.hash(text).alias("tag"), text.alias("text"))


class Chunk(NamedTuple):
    doc: np.ndarray   # ids, ascending by (doc, tag), each document once
    tag: np.ndarray
    texts: list[bytes]
    copies: np.ndarray  # rows of each document


def chunked(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches of (doc_id, tag, text) into chunks of about ``limit`` bytes."""
    held: dict[tuple[int, int], bytes] = {}
    copies: Counter = Counter()
    size = 0

    def chunk() -> Chunk:
        keys = sorted(held)
        ids = np.array(keys, np.int64).reshape(-1, 2)
        return Chunk(ids[:, 0], ids[:, 1], [held[k] for k in keys], np.array([copies[k] for k in keys]))

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for doc, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            text = text.as_py()
            held[doc, tag] = text
            copies[doc, tag] += 1
            size += len(text)
            if size >= limit:
                yield chunk()
                held, copies, size = {}, Counter(), 0
    if held:
        yield chunk()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64))
STEP = np.uint64(0x9E3779B97F4A7C15)
TURN = np.uint64(0xD6E8FEB86659FD93)


def bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the words in a byte array."""
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    powers = np.full(sizes.max(), STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    values = BYTE_HASH[data[~SPACE[data]]] * powers[place]
    return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def runs_of(values: np.ndarray, n: int, salt: int = 1) -> np.ndarray:
    """A hash of every run of ``n`` consecutive values, built by doubling."""
    total = len(values) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    step = np.uint64(int(STEP) * (2 * salt + 1) % 2 ** 64)
    out, done, size, power = np.zeros(total, np.uint64), 0, 1, values
    while True:
        if n & size:
            out = out * TURN + power[done:done + total]
            done += size
        if size * 2 > n:
            return mix(out)
        step = np.uint64((int(step) ** 2 + 2 * size) % 2 ** 64)
        power = power[:-size] * step + power[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones."""
    total, size, low = len(values) - width + 1, 1, values
    if total <= 0:
        return values[:0]
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[:total], low[width - size:width - size + total])


#: The top bit marks the grams that very many windows would choose; any other gram comes first.
HOT = np.uint64(1 << 63)


def ranked(grams: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """The order in which windows choose their minimiser; ``hot`` is sorted."""
    grams = grams >> np.uint64(1)
    if len(hot):
        at = np.minimum(np.searchsorted(hot, grams), len(hot) - 1)
        grams = np.where(hot[at] == grams, grams | HOT, grams)
    return grams


def frequent(minimisers: DataFrame, share: float) -> np.ndarray:
    """The values holding at least ``share`` of all rows' counts, sorted.

    ``minimisers``: (value, n, total), one row per chunk and value that holds
    half that share of its chunk, plus one with a null value for the chunk's
    total.  At most 2 / share values can pass, so the driver may hold them.
    """
    scratch = Scratch(minimisers.sparkSession, "minimisers")
    sums = scratch.save(minimisers.groupBy("value").agg(F.sum("n").alias("n")))
    total = sums.where("value is null").agg(F.sum("n")).first()[0] or 0
    rows = sums.where("value is not null").where(F.col("n") >= total * share / 2).collect()
    scratch.drop(sums)
    return np.array(sorted(r["value"] for r in rows), np.int64).astype(np.uint64)


def count_frequent(values: np.ndarray, share: float) -> pa.RecordBatch:
    """One chunk's rows for ``frequent``."""
    found, n = np.unique(values, return_counts=True)
    keep = n >= max(2, share / 2 * len(values))
    return pa.RecordBatch.from_pydict({
        "value": pa.array([None, *found[keep].astype(np.int64).tolist()], pa.int64()),
        "n": pa.array([len(values), *n[keep].tolist()], pa.int64())})
