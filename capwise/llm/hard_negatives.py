"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of whole-number vectors.  Several candidates are packed
into one wide integer for each dimension: a bias makes their components non-negative,
and each candidate gets a field of its own that is wide enough for any score.  One
product with an anchor's component then serves them all, and the exact scores are
unpacked from the sum.  Doubles hold such integers exactly up to 53 bits, so the
products of two blocks are one matrix product; Python's own integers take their place
where the components are too large for that.

Rows travel in blocks, sorted by label.  The anchors, a stated share of the rows, meet
every block twice: first those that hold their label, for the positives, and then
those that hold another one, for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capwise.llm.vectors import matrix, usable
from capwise.session import Scratch

#: Rows and anchors of a block: the scores of a pair of blocks take 32 MB.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 512
#: Groups of row blocks for each core of the cluster.
SLOTS_A_CORE = 4
#: Bits of an integer that a double holds exactly; fields of one of Python's integers.
DOUBLE_BITS, WIDE_FIELDS = 53, 8
LONG = 2 ** 63 - 1
BLOCK = "block long, ids binary, labels binary, kind string, vectors binary, some_labels array<long>"
POSITIVE = "block long, anchor int, id long, score long"
NEGATIVE = "block long, anchor int, anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows, given as doubles that are whole numbers.

    Scores beyond a long become the nearest long.
    """
    if not len(anchors) or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    bias = max(0.0, -rows.min())
    most = int(np.abs(anchors).sum(1).max()) * int(max(bias, rows.max() + bias))
    width = most.bit_length() + 2
    fields, number = DOUBLE_BITS // width, float
    if not fields:
        whole = np.frompyfunc(int, 1, 1)
        anchors, rows, bias, fields, number = whole(anchors), whole(rows), int(bias), WIDE_FIELDS, int
    biased = np.concatenate((rows + bias, np.zeros((-len(rows) % fields, rows.shape[1]), rows.dtype)))
    packed = sum(part * number(1 << width * f) for f, part in enumerate(np.split(biased, fields)))
    sums = anchors @ packed.T
    half = 1 << width - 1
    sums = (sums.astype(np.int64) if number is float else sums) + sum(half << width * f for f in range(fields))
    out = np.concatenate([(sums >> width * f) % (1 << width) - half for f in range(fields)], axis=1)[:, :len(rows)]
    out = out - (anchors.sum(1) * bias).astype(out.dtype)[:, None]
    return np.clip(out, -LONG - 1, LONG).astype(np.int64)


def _blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut rows of (id, label, vector) into blocks, each sorted by id."""
    def block(held: pa.Table, number: int) -> pa.RecordBatch:
        held = held.sort_by("id").combine_chunks()
        ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
        vectors = np.floor(256 * matrix(held["vector"].combine_chunks()).astype(float))
        # Components of ordinary vectors fit two bytes.
        kind = "int16" if np.abs(vectors).max(initial=0) < 2 ** 15 else "float64"
        return pa.RecordBatch.from_pylist([{"block": number, "ids": ids.tobytes(), "labels": labels.tobytes(), "kind": kind,
                                            "vectors": vectors.astype(kind).tobytes(), "some_labels": np.unique(labels).tolist()}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, TaskContext.get().partitionId() << 32
        for batch in batches:
            held = pa.concat_tables([t for t in (held, pa.Table.from_batches([batch])) if t is not None])
            while len(held) >= size:
                yield block(held[:size], number)
                held, number = held[size:], number + 1
        if held is not None and len(held):
            yield block(held, number)
    return run


def _met(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each pair of blocks: its place, the anchors' ids and labels, the rows' ids and labels, the scores."""
    for i in range(len(batch)):
        ids, labels, a_ids, a_labels = (np.frombuffer(batch[c][i].as_py(), np.int64) for c in ("ids", "labels", "a_ids", "a_labels"))
        rows, anchors = (np.frombuffer(batch[f"{side}vectors"][i].as_py(), batch[f"{side}kind"][i].as_py()).reshape(n, -1).astype(float)
                         for side, n in (("", len(ids)), ("a_", len(a_ids))))
        shared = min(rows.shape[1], anchors.shape[1])
        yield i, a_ids, a_labels, ids, labels, scores(anchors[:, :shared], rows[:, :shared])


def _best_positives(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, a_ids, a_labels, ids, labels, score in _met(batch):
                block = batch["a_block"][i].as_py()
                for a, (anchor, label) in enumerate(zip(a_ids, a_labels)):
                    own = np.flatnonzero((labels == label) & (ids != anchor))
                    if len(own) > top:
                        own = own[score[a, own] >= np.partition(score[a, own], -top)[-top]]
                    own = own[np.argsort(-score[a, own], kind="stable")[:top]]
                    found += [(block, a, *x) for x in zip(ids[own].tolist(), score[a, own].tolist())]
            yield _rows(found, POSITIVE)
    return run


def _best_negatives(top: int, low: int, high: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, a_ids, a_labels, ids, labels, score in _met(batch):
                block, wanted = batch["a_block"][i].as_py(), {}
                for p in batch["positives"][i].as_py():
                    # The range of whole scores; a negative positive score leaves none.
                    wanted.setdefault(p["anchor"], []).append((p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100))
                for a, positives in wanted.items():
                    near = np.flatnonzero((labels != a_labels[a]) & (score[a] >= min(p[2] for p in positives)) & (score[a] <= max(p[3] for p in positives)))
                    near = near[np.argsort(-score[a, near], kind="stable")]
                    falling = -score[a, near]
                    for positive, own_score, least, most in positives:
                        start = np.searchsorted(falling, -most)
                        own = near[start:min(start + top, np.searchsorted(falling, -least, "right"))]
                        found += [(block, a, int(a_ids[a]), positive, own_score, *x) for x in zip(ids[own].tolist(), score[a, own].tolist())]
            yield _rows(found, NEGATIVE)
    return run


def _rows(found: list[tuple], schema: str) -> pa.RecordBatch:
    names = [c.split() for c in schema.split(", ")]
    columns = zip(*found) if found else ([] for _ in names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if kind == "int" else pa.int64()) for c, (_, kind) in zip(columns, names)],
                                      [name for name, _ in names])


def _first(rows: DataFrame, top: int, keys: list[str], score: str, other: str) -> DataFrame:
    """The best rows of each key, numbered; each task drops what it can before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(other))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows``: (vec_id, label, embedding); ``anchors`` says which of them are anchors.
    Each component becomes ``floor(256 * x)``.  An anchor's positives are its best
    rows of the same label, itself aside; for each, the best rows of other labels
    follow whose score is ``low`` to ``high`` percent of the positive's.  Higher scores
    come first, ties by smaller id.  Rows with a null id, label or vector, or a null
    or non-finite component, take no part; of vectors of different lengths the
    shorter goes on with zeros; repeated rows count as rows of their own.
    """
    scratch = Scratch(rows.sparkSession, "hard-negatives")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), anchors.alias("anchor"))
    blocks = lambda df, size: scratch.save(
        df.select("id", "label", "vector").repartitionByRange("label", "id").sortWithinPartitions("label", "id").mapInArrow(_blocks(size), BLOCK))
    others, own = blocks(rows, BLOCK_ROWS), blocks(rows.where("anchor"), BLOCK_ANCHORS)
    own = own.toDF(*(f"a_{c}" for c in own.columns))
    # Each block of rows lies in one slot, and the anchors visit every slot.  There are a few slots
    # for each core, not one for each block, or the anchors' copies would grow with the square of the rows.
    slots = max(1, min(others.count(), SLOTS_A_CORE * rows.sparkSession.sparkContext.defaultParallelism))
    others = others.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)))

    def meeting(anchor_blocks: DataFrame) -> DataFrame:
        # Spark's estimate leaves out that anchors are copied to each slot: without the hint it may broadcast them all.
        copies = anchor_blocks.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
        return others.join(copies.hint("merge"), "slot")

    met = meeting(own).where(F.arrays_overlap("a_some_labels", "some_labels"))
    best = _first(met.mapInArrow(_best_positives(positives), POSITIVE), positives, ["block", "anchor"], "score", "id")
    wanted = scratch.save(best.groupBy(F.col("block").alias("a_block")).agg(F.collect_list(F.struct("anchor", "id", "score")).alias("positives")))
    met = meeting(own.join(wanted, "a_block")).where(
        (F.size(F.array_union("a_some_labels", "some_labels")) > 1))
    return _first(met.mapInArrow(_best_negatives(negatives, low, high), NEGATIVE), negatives,
                  ["block", "anchor", "positive_id", "positive_score"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
