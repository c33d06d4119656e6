"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents of a size band share one parity sketch layout: the hash of each
distinct shingle is XORed into one word of the sketch.  Two sketches differ in at
most as many words as their sets differ in shingles, so with more words than the
largest difference that a linked pair can have, some word is equal.  Documents
are joined on these words, every document with the first of its key, never pair
by pair; the families so found are then verified exactly.

Skew: equal keys of one task are linked there and sent once.  A family too large
for one task is split into blocks, and each two blocks are verified in a task of
their own.  Within a task, documents already in the largest group are not
compared again, so a family of near copies takes few passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capwise.llm import chunks as C
from capwise.operators.graph import connected_components
from capwise.session import Scratch

#: Shingles of the documents that one verifying task holds.
BLOCK_SHINGLES = 2_000_000
#: Shares of the sketch keys that are joined one after another.
KEY_SHARES = 4
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of each text's distinct shingles, sorted by both.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    data = np.frombuffer(b"\n".join(t.translate(LOWER) for t in texts), np.uint8)
    starts, ends = C.bounds(data)
    hashes = C.word_hashes(data, starts, ends)
    stops = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(stops, starts, side="right")
    grams = C.runs_of(hashes, words)
    full = owner[words - 1:] == owner[:len(grams)] if len(grams) else np.zeros(0, bool)
    own, found = owner[:len(grams)][full], grams[full]
    for n in range(1, words):
        counts = np.bincount(owner, minlength=len(texts))
        first = np.searchsorted(owner, np.flatnonzero(counts == n))
        if len(first):
            own = np.concatenate((own, owner[first]))
            found = np.concatenate((found, C.runs_of(hashes, n, 1 + n)[first]))
    order = np.lexsort((found, own))
    own, found = own[order], found[order]
    new = np.concatenate(([True], (own[1:] != own[:-1]) | (found[1:] != found[:-1])))[:len(own)]
    return own[new], found[new]


def size_bands(largest: int, percent: int) -> np.ndarray:
    """The least size of each band; linked sets lie in one band or in neighbouring ones."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(100 * lows[-1] // percent + 1)
    return np.array([*lows, 100 * lows[-1] // percent + 1])


def sketch_keys(own: np.ndarray, found: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, key): the telling words of each text's sketches in its own and the next band.

    A linked set differs from one of s members in d = s (100 - percent) / percent
    shingles at most, so all but d words of the sketches are equal.  Words made
    of fewest shingles tell least: a text leaves out those of under c shingles,
    with the highest c that leaves out fewer than the equal words.  An equal word
    that passes the higher c of two texts is then a key of both.
    """
    lows = size_bands(int(sizes.max(initial=0)), percent)
    band = np.searchsorted(lows, sizes, side="right") - 1
    differ = sizes * (100 - percent) // percent
    numbers, keys = [], []
    for shift in (0, 1):
        layout = band + shift
        most = (lows[np.minimum(layout + 1, len(lows) - 1)] - 1) * (100 - percent) // percent
        words = np.where(sizes > 0, 5 * most // 4 + 2, 0)
        first = np.cumsum(words) - words
        bits = C.mix(found + np.uint64(1))
        place = first[own] + (bits % np.maximum(words, 1)[own].astype(np.uint64)).astype(np.int64)
        sketch = np.zeros(int(words.sum()), np.uint64)
        np.bitwise_xor.at(sketch, place, found)
        filled = np.bincount(place, minlength=len(sketch))
        number = np.repeat(np.arange(len(sizes)), words)
        least = np.zeros(len(sizes), np.int64)
        for c in range(1, 9):
            left_out = np.bincount(number[filled < c], minlength=len(sizes))
            least[left_out < words - differ] = c
        part = np.arange(len(sketch)) - first[number]
        use = filled >= least[number]
        keys.append(C.mix(C.mix(sketch + np.uint64(1)) + (layout[number] * 2 ** 32 + part).astype(np.uint64))[use])
        numbers.append(number[use])
    return np.concatenate(numbers), np.concatenate(keys)


def _sketch(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in C.chunked(batches):
            own, found = shingle_sets(chunk.texts, words)
            sizes = np.bincount(own, minlength=len(chunk.doc))
            known = np.where(chunk.doc == C.NULL_ID, 0, sizes)  # a row without an id is linked with nothing
            keep = known[own] > 0
            number, key = sketch_keys(own[keep], found[keep], known, percent)
            order = np.lexsort((number, key))
            number, key = number[order], key[order]
            new = np.concatenate(([True], key[1:] != key[:-1]))[:len(key)]
            head = number[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            links = np.unique(np.stack((number, head))[:, number != head], axis=1)
            by = np.argsort(number[new], kind="stable")
            cut = lambda numbers: np.searchsorted(numbers, np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(chunk.doc), pa.array(sizes.astype(np.int64)), pa.array(chunk.copies),
                pa.ListArray.from_arrays(cut(number[new][by]), pa.array(key[new][by].astype(np.int64))),
                pa.ListArray.from_arrays(cut(links[0]), pa.array(chunk.doc[links[1]]))],
                ["doc_id", "n_shingles", "copies", "keys", "links"])
    return run


def groups_of(own: np.ndarray, found: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A group number for each set: sets joined by chains of links share it.

    Each pass counts one set's common shingles with all others.  Pairs within
    the largest group so far need no test of their own.
    """
    order = np.argsort(found, kind="stable")
    docs, tokens = own[order], found[order]
    new = np.concatenate(([True], tokens[1:] != tokens[:-1]))
    first = np.flatnonzero(new)
    length = np.diff(np.concatenate((first, [len(tokens)])))
    run = np.empty(len(found), np.int64)
    run[order] = np.cumsum(new) - 1
    begin = np.searchsorted(own, np.arange(len(sizes) + 1))
    group, tested = np.arange(len(sizes)), sizes == 0
    while True:
        left = np.flatnonzero(~tested & (group != np.bincount(group).argmax()))
        if not len(left):
            return group
        tested[left[0]] = True
        runs = run[begin[left[0]]:begin[left[0] + 1]]
        n = length[runs]
        at = np.repeat(first[runs] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        common = np.bincount(docs[at], minlength=len(sizes))
        linked = (100 * common >= percent * (sizes[left[0]] + sizes - common)) & (sizes > 0)
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]


def _verify(words: int, percent: int):
    """Rows (family, a, b, doc_id, text) sorted by the first three; gives (src, dst) links that span each group."""
    def links(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        own, found = shingle_sets(texts, words)
        ids = np.array(ids)
        group = groups_of(own, found, np.bincount(own, minlength=len(ids)), percent)
        order = np.lexsort((ids, group))
        new = np.concatenate(([True], np.diff(group[order]) != 0))
        head = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        real = ids[order] != head
        return pa.RecordBatch.from_arrays([pa.array(ids[order][real]), pa.array(head[real])], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []
        for batch in batches:
            *keys, docs = (c.to_pylist() for c in batch.columns[:4])
            for *now, doc, text in zip(*keys, docs, batch.column(4).cast(pa.binary())):
                if now != key and ids:
                    yield links(ids, texts)
                    ids, texts = [], []
                key = now
                ids.append(doc)
                texts.append(text.as_py())
        if ids:
            yield links(ids, texts)
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for each row of ``docs``.

    Texts are compared by their distinct ``words``-word shingles, A-Z lower-cased
    and split at ASCII white space.  Two documents link when the Jaccard
    similarity is at least ``percent`` hundredths; ``component_id`` is the
    smallest id that chains of links reach.  A document without words has no
    shingles and no links, nor has a row without an id (its component is null).
    Rows that share an id count as one document when components are formed.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = C.tagged(docs)
    sketches = scratch.save(rows.mapInArrow(
        _sketch(words, percent), "doc_id long, n_shingles long, copies long, keys array<long>, links array<long>"))
    keyed = sketches.select("doc_id", F.explode("keys").alias("key"))
    first = F.min("doc_id").over(Window.partitionBy("key"))
    # The keys take more room than the texts, so only a share of them is shuffled at a time.
    parts = [scratch.save(keyed.where(F.pmod("key", F.lit(KEY_SHARES)) == share)
                          .select(F.col("doc_id").alias("src"), first.alias("dst")).where("src != dst").distinct())
             for share in range(KEY_SHARES)]
    links = sketches.select(F.col("doc_id").alias("src"), F.explode("links").alias("dst"))
    alike = scratch.save(reduce(DataFrame.unionByName, parts, links).distinct())
    scratch.drop(*parts)
    known = scratch.save(sketches.select("doc_id", "n_shingles", "copies"))
    scratch.drop(sketches)
    families = scratch.save(connected_components(
        alike.select(F.col("src").alias("id")).unionByName(alike.select("dst").withColumnRenamed("dst", "id")), alike)
        .withColumnRenamed("component", "family"))

    scratch.drop(alike)
    sizes = known.groupBy("doc_id").agg(F.sum("n_shingles").alias("n"))
    blocks = (families.join(sizes, families["id"] == sizes["doc_id"]).groupBy("family")
              .agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks")))
    member = (families.join(blocks, "family")
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("id", "family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
    texts = (rows.join(member, rows["doc_id"] == member["id"])
             .select("family", "a", "b", "doc_id", "text")
             .repartition("family", "a", "b").sortWithinPartitions("family", "a", "b", "doc_id"))
    links = texts.mapInArrow(_verify(words, percent), "src long, dst long")
    found = connected_components(families.select("id"), links)
    every_row = known.select("doc_id", "n_shingles", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
    return (every_row.join(found, F.col("doc_id") == F.col("id"), "left")
            .select(F.nullif("doc_id", F.lit(C.NULL_ID)).alias("doc_id"), "n_shingles",
                    F.nullif(F.coalesce("component", "doc_id"), F.lit(C.NULL_ID)).alias("component_id")))
