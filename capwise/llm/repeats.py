"""Find and remove long repeated substrings with enhanced suffix arrays.

Equal windows of ``length`` bytes share the least hash of their short grams.
Neighbouring windows with the same one travel as one string to its bucket.
There a suffix array with common-prefix lengths is built over the strings that
can hold repeats.  A stack scan walks its interval tree; an interval whose
occurrences differ in the byte before them is a maximal repeat, reported with
all its occurrences.  Strings end where their minimiser changes, so a repeat
longer than a string is reported in overlapping pieces.

Skew: a task sends equal strings once and reports its own copies itself, and
grams that very many windows would choose are chosen last.  When groups are asked
for, the places of all copies travel with the one string, as each group lists them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capwise.llm import chunks as C
from capwise.session import Scratch

GRAM = 32
#: Windows of one string at most; a periodic text would otherwise be one long string.
LONGEST_RUN = 1024
#: Bytes of strings that one suffix array covers, unless one minimiser has more.
ARRAY_BYTES = 1_000_000
SENT = ("bucket int, strings binary, size array<int>, low array<int>, again array<boolean>, doc array<long>, "
        "tag array<int>, start array<long>, repeat array<long>")
FOUND = "repeat long, length long, doc_id long, tag int, start long, stop long"


def _minimisers(chunk: C.Chunk, length: int, hot: np.ndarray):
    """Grams, each window's least gram, owner of each byte, and which windows lie in one document."""
    data = np.frombuffer(b"".join(chunk.texts), np.uint8)
    owner = np.repeat(np.arange(len(chunk.texts)), [len(t) for t in chunk.texts])
    gram = min(GRAM, length)
    grams = C.ranked(C.runs_of(C.BYTE_HASH[data], gram), hot)
    low = C.sliding_min(grams, length - gram + 1)
    return data, owner, grams, low, owner[length - 1:] == owner[:len(low)]


def _count(length: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in C.chunked(batches, C.COUNT_BYTES):
            low, full = _minimisers(chunk, length, np.zeros(0, np.uint64))[3:]
            if full.any():
                low = low[full]
                yield C.count_frequent(low[np.concatenate(([True], low[1:] != low[:-1]))], share)
    return run


def _repeated_grams(grams: np.ndarray, low: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Whether a string's minimiser stands in it twice; only then can it hold equal windows."""
    padded = np.concatenate((np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)))
    highest = ~C.sliding_min(~padded, width)
    at = np.flatnonzero(grams == highest)
    pairs = np.concatenate(([0], np.cumsum(grams[at][1:] == grams[at][:-1])))
    a, b = np.searchsorted(at, first), np.searchsorted(at, last + width) - 1
    return pairs[np.maximum(a, b)] > pairs[np.minimum(a, len(pairs) - 1)]


def _digest(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _found(repeat, size, doc, tag, start, stop) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(c, k.to_pandas_dtype()), k) for c, k in zip((repeat, size, doc, tag, start, stop), kinds)],
                                      ["repeat", "length", "doc_id", "tag", "start", "stop"])


def _send(length: int, buckets: int, hot: np.ndarray, every_group: bool):
    kinds = [pa.int32(), pa.binary(), *map(pa.list_, (pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
    names = ["bucket", "strings", "size", "low", "again", "doc", "tag", "start", "repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, chunk in enumerate(C.chunked(batches)):
            data, owner, grams, low, full = _minimisers(chunk, length, hot)
            if not full.any():
                continue
            edge = np.concatenate(([True], (low[1:] != low[:-1]) | ~full[:-1] | (owner[1:len(low)] != owner[:len(low) - 1])))
            index = np.arange(len(low))
            since = index - np.maximum.accumulate(np.where(edge, index, 0))
            edge |= since % LONGEST_RUN == 0
            first = np.flatnonzero(edge & full)
            last = np.flatnonzero(np.concatenate((edge[1:] | ~full[1:], [True])) & full)
            twice = _repeated_grams(grams, low, first, last, length - min(GRAM, length) + 1)
            value = low[first]
            bucket = (C.mix(value) % np.uint64(buckets)).astype(np.int64)
            short = (value & np.uint64(0x7FFFFFFF)).astype(np.int32)
            begin = np.cumsum([0, *map(len, chunk.texts)])
            start = first - begin[owner[first]]
            text = data.tobytes()
            seen: dict[bytes, list[int]] = {}
            for i, (a, b) in enumerate(zip(first.tolist(), (last + length).tolist())):
                seen.setdefault(text[a:b], []).append(i)
            heads = np.array([own[0] for own in seen.values()])
            strings = list(seen)
            copied = np.array([len(own) > 1 for own in seen.values()])
            out = []
            if copied.any() and not every_group:
                groups = [(s, own) for s, own in seen.items() if len(own) > 1]
                own = np.concatenate([g for _, g in groups])
                out.append((number % buckets, None, np.repeat([len(s) for s, _ in groups], [len(g) for _, g in groups]), [], [],
                            chunk.doc[owner[first[own]]], chunk.tag[owner[first[own]]], start[own],
                            np.repeat([_digest(s) for s, _ in groups], [len(g) for _, g in groups])))
            by = np.argsort(bucket[heads], kind="stable")
            ordered = heads[by]
            cuts = np.flatnonzero(np.concatenate(([True], np.diff(bucket[ordered]) != 0, [True])))
            for a, b in zip(cuts[:-1], cuts[1:]):
                parts, own = [strings[i] for i in by[a:b]], ordered[a:b]
                # a repeat inside the string is marked by a negative size
                size, again = np.array([len(p) for p in parts]) * np.where(twice[own], -1, 1), copied[by[a:b]]
                if every_group:  # the further places of a string follow it with size 0
                    places = [seen[p] for p in parts]
                    n = np.array([len(p) for p in places])
                    own, size, again = np.concatenate(places), np.repeat(size, n), np.repeat(again, n)
                    size[np.arange(len(own)) != np.repeat(np.cumsum(n) - n, n)] = 0
                out.append((bucket[own[0]], C.ZSTD.compress(b"".join(parts), asbytes=True), size, short[own], again,
                            chunk.doc[owner[first[own]]], chunk.tag[owner[first[own]]], start[own], []))
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out), kinds)], names)
    return run


def suffix_array(data: np.ndarray, room: np.ndarray | None = None) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """The sorted suffixes, and their ranks by the first 7, 14, 28 ... bytes (prefix doubling).

    ``room`` is the number of bytes from each place to the end of its string; by
    default all data are one string.  A suffix ends with its string, and an end
    sorts before every byte, so suffixes that share a prefix always lie together.
    """
    n = len(data)
    room = n - np.arange(n) if room is None else room
    # nine bits a byte: 0 is the end of a string
    padded, key = np.concatenate((data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64))), np.zeros(n, np.uint64)
    for j in range(7):
        key = key << np.uint64(9) | padded[j:j + n] * (room > j)
    ranks, size, kinds = [], 7, 0
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        ranks.append((size, rank))
        before, kinds = kinds, rank[order[-1]] + 1
        if kinds in (n, before):  # suffixes that are still equal are equal to their ends
            return order, ranks
        after = np.zeros(n, np.int64)
        after[:max(n - size, 0)] = rank[size:] + 1
        key = rank.astype(np.uint64) * np.uint64(n + 1) + (after * (room > size)).astype(np.uint64)
        size *= 2


def common_prefixes(data: np.ndarray, ranks: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray,
                    room: np.ndarray | None = None) -> np.ndarray:
    """The length of the common prefix of the suffixes at ``a`` and ``b``, pair by pair; ``room`` as above."""
    n = len(data)
    most = n - np.maximum(a, b) if room is None else np.minimum(room[a], room[b])
    last = ranks[-1][1]
    out = np.where(last[a] == last[b], most, 0)
    for size, rank in reversed(ranks):
        i, j = a + out, b + out
        out += size * ((out + size <= most) & (rank[np.minimum(i, n - 1)] == rank[np.minimum(j, n - 1)]))
    for _ in range(6):
        i, j = a + out, b + out
        same = (out < most) & (data[np.minimum(i, n - 1)] == data[np.minimum(j, n - 1)])
        out += same
        if not same.any():
            break
    return out


def intervals(prefixes: list[int], low: int, at: int = 0) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals (first, last, length) of at least ``low``, inner ones first.

    ``prefixes[k]`` is shared by suffixes k and k + 1; one stack scan finds the whole tree.
    """
    stack: list[tuple[int, int]] = []
    for k, value in enumerate([*prefixes, 0]):
        first = k
        while stack and stack[-1][1] > value:
            first, length = stack.pop()
            yield at + first, at + k, length
        if value >= low and (not stack or stack[-1][1] < value):
            stack.append((first, value))


class Repeats:
    """The maximal repeats of some strings: intervals of the sorted suffixes that have room for one."""

    def __init__(self, strings: list[bytes], length: int):
        sizes = np.array([len(s) for s in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        self.begin = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(strings)), sizes)
        room = (self.begin + sizes)[self.owner] - np.arange(len(data))
        order, ranks = suffix_array(data, room)
        self.order = order = order[room[order] >= length]
        near = common_prefixes(data, ranks, order[:-1], order[1:], room)
        before = np.where(order == self.begin[self.owner[order]], 256 + np.arange(len(order)), data[order - 1])
        changes = np.concatenate(([0], np.cumsum(before[1:] != before[:-1])))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], near >= length, [False])).astype(np.int8)))
        self.found: list[tuple[int, int, int]] = []
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if changes[a] != changes[b]:  # else every occurrence has the same byte before it: part of a longer repeat
                self.found += [i for i in intervals(near[a:b].tolist(), length, a) if changes[i[0]] != changes[i[1]]]

    def groups(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(string numbers, offsets, repeat's length) of each maximal repeat, with all occurrences."""
        for first, last, size in self.found:
            places = np.sort(self.order[first:last + 1])
            yield self.owner[places], places - self.begin[self.owner[places]], size

    def covered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(string number, start, stop) of the stretches that the repeats cover."""
        reach = np.zeros(len(self.order), np.int64)
        for first, last, size in self.found:
            np.maximum(reach[first:last + 1], size, out=reach[first:last + 1])
        some = np.flatnonzero(reach)
        some = some[np.argsort(self.order[some])]
        at = self.order[some]
        stop = np.maximum.accumulate(at + reach[some])
        own = self.owner[at]
        new = np.concatenate(([True], (at[1:] > stop[:-1]) | (own[1:] != own[:-1])))[:len(at)]
        last = np.concatenate((new[1:], [True]))[:len(at)]
        own = own[new]
        return own, at[new] - self.begin[own], stop[last] - self.begin[own]


class _Bucket:
    """The strings of one bucket with their places."""

    def __init__(self):
        self.places: dict[bytes, list[tuple[int, int, int]]] = {}
        self.again: set[bytes] = set()
        self.by_low: dict[int, dict[bytes, bool]] = defaultdict(dict)

    def add(self, text: bytes, low: int, twice: bool, again: bool, place: tuple[int, int, int]) -> None:
        self.places.setdefault(text, []).append(place)
        self.by_low[low][text] = twice
        if again:
            self.again.add(text)

    def spans(self, numbers: np.ndarray, offsets: np.ndarray, size: int, strings: list[bytes]) -> list[tuple]:
        """(doc, tag, start, stop) of the occurrences; those that overlap in a string are one span."""
        new = np.concatenate(([True], (np.diff(numbers) != 0) | (np.diff(offsets) > size)))
        last = np.concatenate((new[1:], [True]))
        return [(doc, tag, start + a, start + b + size)
                for i, a, b in zip(numbers[new].tolist(), offsets[new].tolist(), offsets[last].tolist())
                for doc, tag, start in self.places[strings[i]]]


def _groups(bucket: _Bucket) -> Iterator[list[bytes]]:
    """Strings that may share windows, in parts for one suffix array each."""
    part, size = [], 0
    for own in bucket.by_low.values():
        if len(own) > 1 or any(own.values()):
            part += own
            size += sum(map(len, own))
            if size >= ARRAY_BYTES:
                yield part
                part, size = [], 0
    if part:
        yield part


def _scan(length: int, every_group: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Bucket()
        for batch in batches:
            for i in range(batch.num_rows):
                row = [c[i] for c in batch.columns]
                size, low, again, doc, tag, start, repeat = (x.values.to_numpy(zero_copy_only=False) for x in row[2:])
                if not row[1].is_valid:
                    yield _found(repeat, size, doc, tag, start, start + size)
                    continue
                text, at = C.ZSTD.decompress(row[1].as_py(), int(np.abs(size).sum()), asbytes=True), 0
                for n, value, more, *place in zip(*(x.tolist() for x in (size, low, again, doc, tag, start))):
                    if n:
                        string, twice = text[at:at + abs(n)], n < 0
                        at += abs(n)
                    bucket.add(string, value, twice, more, tuple(place))
        rows: list[tuple] = []
        for text, places in bucket.places.items():
            if len(places) > 1 and len(set(places)) > 1 or text in bucket.again:
                name, n = _digest(text) if every_group else 0, len(text)
                rows += [(name, n, doc, tag, start, start + n) for doc, tag, start in places]
            if len(rows) >= 100_000:
                yield _found(*zip(*rows))
                rows = []
        for strings in _groups(bucket):
            repeats = Repeats(strings, length)
            if every_group:
                for numbers, offsets, size in repeats.groups():
                    name = _digest(strings[numbers[0]][offsets[0]:offsets[0] + size])
                    rows += [(name, size, *span) for span in bucket.spans(numbers, offsets, size, strings)]
            else:
                rows += [(0, 0, doc, tag, start + a, start + b) for i, a, b in zip(*(x.tolist() for x in repeats.covered()))
                         for doc, tag, start in bucket.places[strings[i]]]
            if len(rows) >= 100_000:
                yield _found(*zip(*rows))
                rows = []
        if rows:
            yield _found(*zip(*rows))
    return run


def _repeats(docs: DataFrame, length: int, buckets: int | None, every_group: bool) -> DataFrame:
    buckets = buckets or C.buckets_for(docs)
    rows, share = C.tagged(docs), 1 / (8 * buckets)
    hot = C.frequent(rows.mapInArrow(_count(length, share), "value long, n long"), share)
    return (rows.mapInArrow(_send(length, buckets, hot, every_group), SENT).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(_scan(length, every_group), FOUND))


def _joined(found: DataFrame) -> DataFrame:
    """Pieces of one repeat as one: those that overlap and have the same occurrences, at the same distances."""
    scratch = Scratch(found.sparkSession, "repeat-groups")
    found = scratch.save(found)
    # Written, so that Spark can split a piece with very many occurrences among tasks in the joins.
    first = scratch.save(found.groupBy("repeat", "length").agg(F.min(F.struct("doc_id", "tag", "start")).alias("first")))
    place = F.xxhash64("doc_id", "tag", F.col("start") - F.col("first.start"), F.col("stop") - F.col("start") - F.col("length"))
    pieces = found.join(first.drop("length"), "repeat").groupBy("repeat", "length", "first").agg(
        F.count(F.lit(1)).alias("n"), F.sum(place.cast("decimal(38,0)")).alias("places"))
    own = Window.partitionBy("first.doc_id", "first.tag", "n", "places").orderBy("first.start", "length")
    end = F.col("first.start") + F.col("length")
    apart = F.coalesce(F.col("first.start") > F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    pieces = pieces.withColumn("end", end).withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(own))
    runs = scratch.save(pieces.groupBy("first.doc_id", "first.tag", "n", "places", "run").agg(
        F.min_by("repeat", F.struct("first.start", "length")).alias("repeat"), (F.max("end") - F.min("first.start")).alias("whole")).select("repeat", "whole"))
    return found.join(runs, "repeat").select(
        "repeat", F.col("whole").alias("length"), "doc_id", "tag", "start", (F.col("stop") + F.col("whole") - F.col("length")).alias("stop"))


def repeat_groups(docs: DataFrame, length: int = 200, buckets: int | None = None) -> DataFrame:
    """(repeat, length, doc_id, tag, start, stop): the maximal repeats, each with all its occurrences.

    ``repeat`` names the group; offsets count UTF-8 bytes.  Occurrences that overlap
    within a string are one row.  Where the middle of a repeat occurs in further
    places, the parts on its two sides are groups of their own.
    """
    return _joined(_repeats(docs, length, buckets, True))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, own in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
            text, kept, end, runs, at = text.as_py(), [], 0, 0, -1
            for span in sorted((s["start"], s["stop"]) for s in own.as_py() or []):
                if span[0] > end or at < 0:
                    kept.append(text[end:span[0]])
                    runs += 1
                    at = span[0]
                end = max(end, span[1])
            kept = b"".join((*kept, text[end:]))
            out.append((len(text), len(text) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(list(c), k) for c, k in zip(
                list(zip(*out)) or [()] * 5, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame, length: int = 200, buckets: int | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256), one row for each row of ``docs``.

    Every byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else goes, in all its occurrences.  ``kept`` holds the other bytes;
    a cut can split a character, so they are binary.  Rows equal in id and text
    count as one document, a null text is empty, and a text shorter than
    ``length`` stays whole.
    """
    spans = (_repeats(docs, length, buckets, False).groupBy("doc_id", "tag")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    rows = C.tagged(docs).join(spans, ["doc_id", "tag"], "left").select("doc_id", "text", "spans")
    return (rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(C.NULL_ID))))
