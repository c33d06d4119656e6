"""Remove word windows that occur earlier in the corpus, by super-k-mers.

Every window of ``window`` words has a minimiser: the least hash among its short
word grams.  Neighbouring windows mostly share it, so they travel as one packed
string to the minimiser's bucket, where sorting brings equal windows together.
The first occurrence stays; the words that any later one covers go.

Skew: a task settles the repeats among its own documents first and sends each
window once, so a passage found everywhere costs a bucket one copy per task.
Grams that very many windows would choose are found beforehand and chosen last;
text around a common line therefore spreads by its other words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.llm import chunks as C

GRAM = 6
#: Windows a bucket holds before it sorts them and keeps the first of each.
SETTLE_AT = 3_000_000
SENT = "bucket int, words binary, doc array<long>, tag array<int>, start array<long>, stop array<long>"
SPAN = "doc_id long, tag int, start long, stop long"


def _windows(data: np.ndarray, window: int):
    """Word bounds, line of each word, and the full windows' first words.  Lines never share a window."""
    starts, ends = C.bounds(data)
    lines = np.searchsorted(starts, np.flatnonzero(data == 10))
    line = np.repeat(np.arange(len(lines) + 1), np.diff(np.concatenate(([0], lines, [len(starts)]))))
    full = line[window - 1:] == line[:len(line) - window + 1] if len(line) >= window else np.zeros(0, bool)
    return starts, ends, line, full


def _packed(texts: list[bytes]) -> np.ndarray:
    """One text a line; all other white space becomes blanks."""
    blank = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
    return np.frombuffer(b"\n".join(t.translate(blank) for t in texts), np.uint8)


def _chosen(hashes: np.ndarray, window: int, hot: np.ndarray) -> np.ndarray:
    gram = min(GRAM, window)
    return C.sliding_min(C.ranked(C.runs_of(hashes, gram), hot), window - gram + 1)


def _count(window: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in C.chunked(batches, C.COUNT_BYTES):
            data = _packed(chunk.texts)
            starts, ends, _, full = _windows(data, window)
            if full.any():
                low = _chosen(C.word_hashes(data, starts, ends), window, np.zeros(0, np.uint64))[full]
                yield C.count_frequent(low[np.concatenate(([True], low[1:] != low[:-1]))], share)
    return run


def _ranges(doc, tag, start, window: int):
    """Merge the windows at neighbouring ``start`` into (doc, tag, start, stop); sorted input."""
    new = np.concatenate(([True], (np.diff(start) != 1) | (np.diff(doc) != 0) | (np.diff(tag) != 0)))[:len(start)]
    last = np.concatenate((new[1:], [True]))[:len(start)]
    return doc[new], tag[new], start[new], start[last] + window


def _send(window: int, buckets: int, hot: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in enumerate(C.chunked(batches)):
            data = _packed(chunk.texts)
            starts, ends, line, full = _windows(data, window)
            if not full.any():
                continue
            hashes = C.word_hashes(data, starts, ends)
            place = np.arange(len(line)) - np.searchsorted(line, line)
            at = np.flatnonzero(full)
            print_a, print_b = C.runs_of(hashes, window)[at], C.runs_of(hashes, window, 2)[at]
            order = np.argsort(print_a, kind="stable")
            again = (print_a[order[1:]] == print_a[order[:-1]]) & (print_b[order[1:]] == print_b[order[:-1]])
            later = np.zeros(len(line), bool)
            later[at[order[1:][again]]] = True

            rows = []
            gone = np.flatnonzero(later)
            if len(gone):
                doc, tag, start, stop = _ranges(chunk.doc[line[gone]], chunk.tag[line[gone]], place[gone], window)
                rows.append((number % buckets, None, doc, tag, start, stop))

            low = _chosen(hashes, window, hot)
            send = full & ~later[:len(full)]
            edge = np.concatenate(([True], (low[1:] != low[:-1]) | ~send[:-1] | (line[1:len(low)] != line[:len(low) - 1])))
            first = np.flatnonzero(edge & send)
            stops = np.flatnonzero(np.concatenate((edge[1:] | ~send[1:], [True])) & send)
            bucket = (C.mix(low[first]) % np.uint64(buckets)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            first, stops, bucket = first[by], stops[by], bucket[by]
            text = data.tobytes()
            parts = [text[a:b] for a, b in zip(starts[first].tolist(), ends[stops + window - 1].tolist())]
            cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
            for a, b in zip(cuts[:-1], cuts[1:]):
                own = first[a:b]
                rows.append((bucket[a], C.ZSTD.compress(b"\n".join(parts[a:b]), asbytes=True), chunk.doc[line[own]],
                             chunk.tag[line[own]], place[own], [sum(map(len, parts[a:b])) + b - a - 1]))
            yield pa.RecordBatch.from_arrays([
                pa.array([int(r[0]) for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
                pa.array([r[2] for r in rows], pa.list_(pa.int64())), pa.array([r[3].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                pa.array([r[4] for r in rows], pa.list_(pa.int64())), pa.array([r[5] for r in rows], pa.list_(pa.int64()))],
                ["bucket", "words", "doc", "tag", "start", "stop"])
    return run


def _spans(doc, tag, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(tag.astype(np.int32), pa.int32()),
                                       pa.array(start, pa.int64()), pa.array(stop, pa.int64())],
                                      ["doc_id", "tag", "start", "stop"])


def _settle(held: list[np.ndarray], window: int):
    """Sort windows (two hashes, doc, tag, start); return the first of each, and the spans of the rest."""
    rows = [np.concatenate(x) for x in zip(*held)]
    order = np.argsort(rows[0], kind="stable")
    near = rows[0][order[1:]] == rows[0][order[:-1]]
    many = np.concatenate((near, [False])) | np.concatenate(([False], near))
    some = order[many]
    some = some[np.lexsort([rows[i][some] for i in (4, 3, 2, 1, 0)])]
    a, b, doc, tag, start = (x[some] for x in rows)
    new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[:len(some)]
    head = np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))
    late = (doc != doc[head]) | (tag != tag[head]) | (start != start[head])
    first = np.concatenate((order[~many], some[new]))
    gone = np.lexsort((start[late], tag[late], doc[late]))
    return [x[first] for x in rows], _ranges(doc[late][gone], tag[late][gone], start[late][gone], window)


def _count_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                _, words, doc, tag, start, stop = (c[i] for c in batch.columns)
                doc, tag, start, stop = (x.values.to_numpy(zero_copy_only=False) for x in (doc, tag, start, stop))
                if not words.is_valid:
                    yield _spans(doc, tag, start, stop)
                    continue
                data = np.frombuffer(C.ZSTD.decompress(words.as_py(), int(stop[0])), np.uint8)
                begins, ends, line, full = _windows(data, window)
                hashes, at = C.word_hashes(data, begins, ends), np.flatnonzero(full)
                own = line[at]
                held.append((C.runs_of(hashes, window)[at], C.runs_of(hashes, window, 2)[at], doc[own],
                             tag[own], start[own] + at - np.searchsorted(line, own)))
                size += len(at)
                if size >= SETTLE_AT:
                    first, spans = _settle(held, window)
                    yield _spans(*spans)
                    held, size = [first], len(first[0]) // 2
        if held:
            yield _spans(*_settle(held, window)[1])
    return run


def repeated_spans(docs: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """(doc_id, tag, start, stop): words covered by windows that start earlier elsewhere.

    Earlier means a smaller ``doc_id``, then a smaller tag, then an earlier
    start.  Spans may overlap.  See ``chunks.tagged`` for ``tag`` and nulls.
    """
    buckets = buckets or C.buckets_for(docs)
    rows, share = C.tagged(docs), 1 / (8 * buckets)
    hot = C.frequent(rows.mapInArrow(_count(window, share), "value long, n long"), share)
    return (rows.mapInArrow(_send(window, buckets, hot), SENT).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(_count_windows(window), SPAN))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, texts, spans = batch.columns
        out = []
        for text, own in zip(texts.cast(pa.binary()), spans):
            words = text.as_py().split()
            n = len(words)
            if own.is_valid:
                keep = bytearray(b"\1") * n
                for span in own.as_py():
                    keep[span["start"]:span["stop"]] = bytes(span["stop"] - span["start"])
                words = list(compress(words, keep))
            kept = b" ".join(words)
            out.append((n, n - len(words), kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([doc, *map(pa.array, columns[:2], [pa.int64()] * 2),
                                          pa.array(columns[2], pa.binary()).cast(pa.string()),
                                          pa.array(columns[3], pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])


def without_repeats(docs: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text, kept_sha256), one row for each row of ``docs``.

    Words are runs of anything but ASCII white space.  Removed are the words in
    ``repeated_spans``; the others stay, joined by one blank.  Rows equal in id
    and text count as one document and get equal results, a null text has no
    words, and a text shorter than the window loses none.
    """
    spans = (repeated_spans(docs, window, buckets).groupBy("doc_id", "tag")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = C.tagged(docs).join(spans, ["doc_id", "tag"], "left")
    return (rows.select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(C.NULL_ID))))
