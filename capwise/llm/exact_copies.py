"""Find documents with equal texts by merging sorted runs of digests in a tree.

Each partition sorts the digests of its texts and keeps one entry for each: the
identifier that stays and the number of rows.  Then partitions exchange their runs
in rounds, like the levels of a binomial tree: in round k those whose numbers differ in
the k-th digit alone deal their entries out by the k-th digit of the digest, merge
what they get in digest order, and again keep one entry for each digest.  After the
last round an entry lies in the partition that its digest names.

A text with very many copies is one entry a partition from the start, so no task
ever gathers its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capwise.session import Scratch

#: Most partitions that exchange runs with each other in one round.
MAX_FAN = 16
ENTRY = "at long, digest binary, proof long, id long, n long"


def _merged(largest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join neighbours of equal text in a sorted run; the last entry waits for the next batch."""
    best = np.maximum if largest else np.minimum

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = pa.RecordBatch.from_arrays(batch.columns, batch.schema.names)  # all columns nullable, like those held
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            same = np.ones(table.num_rows - 1, bool)
            for name in ("at", "digest", "proof"):
                column = table[name]
                same &= pc.equal(column[1:], column[:-1]).to_numpy()
            first = np.flatnonzero(np.concatenate(([True], ~same)))
            ids, n = table["id"].to_numpy(), table["n"].to_numpy()
            table = table.take(first).set_column(3, "id", [best.reduceat(ids, first)]).set_column(
                4, "n", [np.add.reduceat(n, first)]).combine_chunks()
            yield from table[:-1].to_batches()
            held = table[-1:].to_batches()[0]
        if held is not None:
            yield held
    return run


def groups(digests: DataFrame, partitions: int, largest: bool = False) -> DataFrame:
    """(digest, proof, id, n): the entry that stays for each text, and its rows.

    ``digests``: (digest, proof, id).  ``partitions`` is the least number of
    partitions among which the entries end up.
    """
    rounds = next(r for r in range(1, 64) if MAX_FAN ** r >= partitions)
    fan = next(f for f in range(1, MAX_FAN + 1) if f ** rounds >= partitions)
    places = fan ** rounds
    order = ("at", "digest", "proof")
    runs = digests.select((F.spark_partition_id() % places).cast("long").alias("at"), "digest", "proof", "id", F.lit(1).cast("long").alias("n"))
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merged(largest), ENTRY)
    for k in range(rounds):
        digit = f"div {fan ** k} % {fan}"
        runs = runs.withColumn("at", F.expr(f"at + (pmod(proof, {places}) {digit} - at {digit}) * {fan ** k}"))
        runs = runs.repartitionById(places, F.col("at").cast("int")).sortWithinPartitions(*order).mapInArrow(_merged(largest), ENTRY)
    return runs.select("digest", "proof", "id", "n")


def mark_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest): one row for each row of ``docs``.

    Texts are equal when they are identical; a null text counts as empty.  Equality is judged by SHA-256 and, to verify it, by a second hash over text and length.  Of
    equal texts the row with the smallest ``doc_id`` stays, or with the largest.  Rows
    that share both id and text stay or go together.  Rows without an id stay only if
    no copy has one.
    """
    scratch = Scratch(docs.sparkSession, "exact-copies")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = -2 ** 63 if largest else 2 ** 63 - 1
    # Written once, as two steps read it and the texts are long.
    digests = scratch.save(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text, F.length(text)).alias("proof")))
    conf = docs.sparkSession.conf
    partitions = max(int(conf.get("spark.sql.shuffle.partitions")), digests.rdd.getNumPartitions())
    stays = groups(digests.select("digest", "proof", F.coalesce("doc_id", F.lit(none)).alias("id")), partitions, largest)
    # A sort-merge join, as Spark can split the copies of one text among tasks there.
    rows = digests.join(stays.hint("merge"), ["digest", "proof"])
    keep = F.when(F.col("id") != none, F.col("id"))
    return rows.select("doc_id", keep.alias("keep_id"), F.col("n").alias("group_size"),
                       F.col("doc_id").eqNullSafe(keep).alias("kept"), "digest")
