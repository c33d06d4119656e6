"""A factorisation machine that scores the quality of texts.

A text's features are its hashed words, the structure of its writing, and its
size.  The machine adds a weight for each feature and a product of two short
vectors for each pair; by the sum-of-squares identity all pairs together cost
one pass over the features.  It is trained on a bounded sample of labelled rows,
the rest of the work runs in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.llm import chunks as C

WORD_BUCKETS = 4096
#: Bits of the scales on which a structure statistic is read: it sets one feature of LEVELS.
LEVELS = 12
KINDS = {"letter": rb"[A-Za-z\x80-\xff]", "upper": rb"[A-Z]", "digit": rb"[0-9]", "mark": rb"[#*$%&|<>!@^~=_{}\\[\\]]", "stop": rb"[.,;:?]"}
STATISTICS = ("letter", "upper", "digit", "mark", "stop", "distinct", "commonest", "word_size", "words", "bytes", "lines")


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray   # (features,)
    factors: np.ndarray   # (features, rank)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, feature, value), sorted by text; every text has its structure features."""
    import re
    number, hashes = [np.zeros(0, np.int64)], []
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, ends = C.bounds(data)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    hashes = C.word_hashes(data, starts, ends)
    pairs, counts = np.unique(np.stack((owner, (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64))), axis=1, return_counts=True)
    weight = np.log1p(counts)
    norm = np.sqrt(np.bincount(pairs[0], weight ** 2, len(texts)))
    tables = {k: np.array([bool(re.match(p, bytes([b]))) for b in range(256)]) for k, p in KINDS.items()}
    line = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[:len(data)]
    n_words = np.bincount(owner, minlength=len(texts))
    size = np.maximum([len(t) for t in texts], 1)
    share = {k: np.bincount(line, t[data], len(texts)) / size for k, t in tables.items()}
    most = np.zeros(len(texts))
    np.maximum.at(most, pairs[0], counts)
    some = np.maximum(n_words, 1)
    share |= {"distinct": np.bincount(pairs[0], minlength=len(texts)) / np.minimum(some, WORD_BUCKETS), "commonest": most / some,
              "word_size": np.bincount(owner, ends - starts, len(texts)) / some / 20, "words": np.log2(n_words + 1) / 20,
              "bytes": np.log2(size) / 24, "lines": np.bincount(line, data == 10, len(texts)) / some}
    level = np.stack([np.clip(np.sqrt(np.clip(share[k], 0, 1)) * LEVELS, 0, LEVELS - 1).astype(np.int64) for k in STATISTICS], 1)
    column = WORD_BUCKETS + np.arange(len(STATISTICS)) * LEVELS + level
    number = np.concatenate((pairs[0], np.repeat(np.arange(len(texts)), len(STATISTICS))))
    feature = np.concatenate((pairs[1], column.ravel()))
    value = np.concatenate((weight / norm[pairs[0]], np.full(column.size, len(STATISTICS) ** -0.5)))
    order = np.argsort(number, kind="stable")
    return number[order], feature[order], value[order]


def margins(machine: Machine, number: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log odds of each text, and the sums of its features' vectors.

    Pairs sum to ((sum v x)^2 - sum (v x)^2) / 2, one term for each dimension.
    """
    first = np.flatnonzero(np.diff(number, prepend=-1))
    vectors = machine.factors[feature] * value[:, None]
    sums = np.add.reduceat(vectors, first)
    pairs = ((sums ** 2).sum(1) - np.add.reduceat((vectors ** 2).sum(1), first)) / 2
    return machine.bias + np.add.reduceat(machine.weights[feature] * value, first) + pairs, sums


def train(number: np.ndarray, feature: np.ndarray, value: np.ndarray, label: np.ndarray,
          rank: int = 6, passes: int = 30, batch: int = 256, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Fit by Adam on the logistic loss; both labels weigh the same in total."""
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + LEVELS * len(STATISTICS)
    state = [np.zeros(1), np.zeros(size), rng.normal(0, 0.01, (size, rank))]
    if len(set(label.tolist())) < 2:  # nothing to tell apart: the label itself, or even odds without any
        return Machine(4.0 * (2 * label[0] - 1) if len(label) else 0.0, state[1], state[2] * 0)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    begin, step = np.searchsorted(number, np.arange(len(label) + 1)), 0
    for _ in range(passes):
        order = rng.permutation(len(label))
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            n = begin[chosen + 1] - begin[chosen]
            at = np.repeat(begin[chosen] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            own, f, x = np.repeat(np.arange(len(chosen)), n), feature[at], value[at]
            odds, sums = margins(Machine(state[0][0], state[1], state[2]), own, f, x)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[chosen]) * weight[chosen] / len(chosen)
            slope = error[own] * x
            grown = slope[:, None] * (sums[own] - state[2][f] * x[:, None])
            grads = [np.array([error.sum()]), np.bincount(f, slope, size),
                     np.stack([np.bincount(f, grown[:, k], size) for k in range(rank)], 1)]
            step += 1
            for i, (param, grad, (mean, square)) in enumerate(zip(state, grads, moments)):
                grad = grad + decay * param * (i > 0)
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad ** 2 - square)
                param -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Machine(float(state[0][0]), state[1], state[2])


def _parts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for i in range(0, batch.num_rows, 1000):
        part = batch.slice(i, 1000)
        yield part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in _parts(batch, 2):
            number, feature, value = features(texts)
            cut = np.searchsorted(number, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.ListArray.from_arrays(cut, pa.array(feature)), pa.ListArray.from_arrays(cut, pa.array(value))],
                ["doc_id", "label", "feature", "value"])


def fit(docs: DataFrame, labels: DataFrame, column: str = "quality", sample: int = 6000) -> Machine:
    """Train on at most ``sample`` labelled documents, those with the least hashes of their ids.

    ``labels`` has ``doc_id`` and a 0/1 ``column``; other values are left out.  The driver receives
    the sample's features, at most WORD_BUCKETS numbers a document, never its texts.
    """
    chosen = (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.min(column).cast("long").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
            .select(F.col("id").alias("doc_id"), "label", "text")
            .mapInArrow(_features, "doc_id long, label long, feature array<long>, value array<double>").toArrow())
    table = rows.sort_by("doc_id").combine_chunks()
    lists = table.column("feature").combine_chunks()
    number = np.repeat(np.arange(len(table)), np.array(lists.value_lengths(), dtype=np.int64))
    return train(number, lists.flatten().to_numpy(), table.column("value").combine_chunks().flatten().to_numpy(),
                 table.column("label").to_numpy())


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score), one row for each row of ``docs``; 0 to 1, higher for label 1.

    Scores depend on the text alone.  A null text counts as an empty one, which has a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in _parts(batch, 1):
                odds = margins(shared.value, *features(texts))[0]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
