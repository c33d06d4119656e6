"""Pack tokenized documents into sequences of one length, by harmonic classes.

Class k holds pieces of up to capacity / k tokens, and each of its sequences
takes exactly k of them.  A document's tail that would leave much of its slot
empty is cut to the next class's slot, and the rest goes on to smaller classes.
Tasks pack on their own: no piece is compared with another and nothing is
shuffled.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces under capacity / SMALLEST fill sequences one after another instead of by count.
SMALLEST = 16
#: The share of a slot that a piece may leave empty.
SLACK = 1 / 32
#: Words whose ids a worker keeps; it starts anew beyond that.
KNOWN_WORDS = 1_000_000


class WordIds:
    """Token ids of texts, each distinct word tokenized once.

    For tokenizers that drop white space and never join words across it.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._known: dict[bytes, bytes] = {}
        self._letters, self._stops = self._plain_parts()

    def _plain_parts(self) -> tuple[dict[int, str], dict[str, bytes]]:
        """Letters as the model reads them and ids of stops, if a run of letters is one piece and a stop another."""
        parts = self._tokenizer.pre_tokenizer, self._tokenizer.normalizer
        split = lambda text: [t for t, _ in parts[0].pre_tokenize_str(parts[1].normalize_str(text))]
        letters = [c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº"]
        if None in parts or any(len(split(c)) != 1 for c in letters):
            return {}, {}
        read = {ord(c): split(c)[0] for c in letters}
        run = "".join(letters)
        if split(run + ",") != [run.translate(read), *split(",")]:
            return {}, {}
        ids = lambda text: np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return read, {c: ids(c) for c in ("", ".", ",")}

    def _plain(self, words: list[bytes]) -> list[bytes]:
        """Learn words of plain letters from the model itself; the others are returned."""
        rest, tokenize, pack = [], self._tokenizer.model.tokenize, struct.pack
        for word in words:
            text = word.decode()
            stop = text[-1] if text[-1] in ".," else ""
            run = text[:-1] if stop else text
            if not run or not set(map(ord, run)) <= self._letters.keys():
                rest.append(word)
                continue
            ids = [t.id for t in tokenize(run.translate(self._letters))]
            self._known[word] = pack(f"<{len(ids)}I", *ids) + self._stops[stop]
        return rest

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        found = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        at = np.searchsorted([a for a, _ in found.offsets], starts)
        ids = np.array(found.ids, "<u4").tobytes()
        for word, a, b in zip(words, at.tolist(), at[1:].tolist()):
            self._known[word] = ids[4 * a:4 * b]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self._known) > KNOWN_WORDS:
            self._known = {}
        split = [t.split() for t in texts]
        new = self._plain(list(set().union(*split).difference(self._known)))
        for i in range(0, len(new), 20_000):
            self._learn(new[i:i + 20_000])
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


class HarmonicBins:
    """The open sequences of one task."""

    def __init__(self, capacity: int, first_id: int):
        self._capacity, self._next_id = capacity, first_id
        self._open: dict[int, list[tuple]] = {}
        self._rest: list[tuple] = []
        self._room = capacity

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for doc, start, ids, total in pieces:
            out.append((doc, start, ids, total, self._next_id, offset))
            offset += len(ids) // 4
        self._next_id += 1
        return out

    def _pour(self, doc, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        """Fill sequences to the last token, cutting the piece where one is full."""
        while ids:
            part, ids = ids[:4 * self._room], ids[4 * self._room:]
            self._rest.append((doc, start, part, total))
            start += len(part) // 4
            self._room -= len(part) // 4
            if not self._room:
                yield from self._close(self._rest)
                self._rest, self._room = [], self._capacity

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            k = max(1, self._capacity // left)
            if k >= SMALLEST:
                yield from self._pour(doc, start, ids[4 * start:], total)
                return
            slot = self._capacity // k
            if left < slot * (1 - SLACK):
                k += 1
                slot = self._capacity // k
            size = min(left, slot)
            own = self._open.setdefault(k, [])
            own.append((doc, start, ids[4 * start:4 * (start + size)], total))
            start += size
            if len(own) == k:
                yield from self._close(self._open.pop(k))

    def finish(self) -> Iterator[tuple]:
        """The pieces of classes that did not come to their count fill the last sequences."""
        for _, own in sorted(self._open.items()):
            for piece in own:
                yield from self._pour(*piece)
        self._open = {}
        if self._rest:
            yield from self._close(self._rest)


_ready: dict[str, WordIds] = {}


def _pack(tokenizer_json: str, capacity: int, end_id: int):
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_json not in _ready:
            _ready.clear()
            _ready[tokenizer_json] = WordIds(tokenizer_json)
        words = _ready[tokenizer_json]
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 36)
        end = np.array([end_id], "<u4").tobytes()
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
                rows = [row for doc, ids in zip(part.column(0).to_pylist(), words.encode(texts)) for row in bins.add(doc, ids + end)]
                if rows:
                    yield batch_of(rows)
        if rows := list(bins.finish()):
            yield batch_of(rows)
    return run


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """(doc_id, start, ids, doc_tokens, sequence_id, offset), one row for each piece.

    A document is its text's token ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  Every row of ``docs`` is packed, repeated ones too.
    ``ids`` are little-endian unsigned 32-bit numbers, ``start`` counts the
    document's ids before the piece, and the pieces of a sequence follow each
    other from ``offset`` 0.  Only the last sequence of a task is not full by
    more than the slack.  ``tokenizer`` is the path of a ``tokenizers`` file that
    the driver reads; its splitting must drop white space.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(_pack(spec, capacity, end_id), PACKED)
