"""Exact similarity join on token-sorted name keys, without all pairs.

Two keys whose similarity reaches ``tau`` differ by at most
``(1 - tau) * (len a + len b)`` single-character insertions and deletions.
Cut the right key into one piece more than that, and some piece stands unchanged
in the left key.  Take the first piece up to whose end there are fewer edits than
pieces: exactly one edit per earlier piece lies before it, so the piece is shifted by
``i - 1, i - 3, ..., 1 - i`` characters, and no further than the edits left over
allow (the pass-join of Li et al. 2011, for insertions and deletions alone).  The
join is on the right key's length, the piece's number and its text; it is lossless.
Names built from the same syllables share many pieces, so the join itself drops
pairs whose letters differ in more places than there may be edits, by comparing one
number for each key, and then pairs whose Levenshtein distance, which is never more than
the insertions and deletions, is too large.  Only the few pairs left are shuffled and scored.

``best_match`` finds, for every left key, the right key with the highest
similarity (ties to the smallest key).  A key with a partner at ``NEAR`` or above
is settled by the join, since every better pair is a candidate too.  The few keys
left over have no close partner but still get their best one: blocks of them meet
blocks of right keys (see ``capwise.functions.nearest``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capwise.functions.nearest import Names
from capwise.functions.similarity import token_sort_similarity
from capwise.session import materialize

# Similarity at which the piece join settles a best match.
NEAR = 0.845
# Least similarity of the piece join; below it pieces would be empty.
SHORTEST = 0.7
# Keys of a block; a task holds one block of each side.
BLOCK_KEYS = 8192
# Keeps float error from cutting an allowed edit.
EPS = 1e-6


def _letters() -> Column:
    """A bit for each letter of ``tok`` and its how-manieth of that letter it is.

    An insertion or deletion changes one such place, so at most one bit, whichever places share a bit.
    """
    return F.expr("""aggregate(sequence(1, length(tok)), 0L, (bits, i) -> bits | shiftleft(1L, pmod(
        ascii(substring(tok, i, 1)) - 97 + 26 * (i - 1 - length(replace(substring(tok, 1, i - 1), substring(tok, i, 1), ''))), 64)))""")


def _right_pieces(right: DataFrame, tau: float, by: Sequence[str], self_join: bool) -> DataFrame:
    """(by..., r_key, r_tok, r_letters, r_len, i, piece): each right key cut into its pieces."""
    cut = right.where("tok != ''").select(*by, F.col("key").alias("r_key"), "tok", _letters().alias("r_letters"), F.length("tok").alias("r_len"))
    cut = cut.withColumn("n", F.expr(_pieces(tau, self_join))).withColumn("i", F.explode(F.expr("sequence(1, n)")))
    return cut.select(*by, "r_key", F.col("tok").alias("r_tok"), "r_letters", "r_len", "i", F.expr(f"substring(tok, {_START} + 1, {_END} - {_START})").alias("piece"))


def _left_pieces(left: DataFrame, tau: float, by: Sequence[str], self_join: bool) -> DataFrame:
    """(by..., l_key, l_tok, l_letters, r_len, i, piece): where a right key of length ``r_len`` may have its pieces.

    With ``self_join`` right keys are no shorter than the left one.
    """
    at = left.where("tok != ''").select(*by, F.col("key").alias("l_key"), "tok", _letters().alias("l_letters"), F.length("tok").alias("l_len"))
    shortest, longest = 1 if self_join else tau / (2 - tau), (2 - tau) / tau
    at = at.withColumn("r_len", F.explode(F.expr(
        f"sequence(greatest(1, int(ceil(l_len * {shortest!r}D - {EPS}D))), int(floor(l_len * {longest!r}D + {EPS}D)))")))
    at = (at.withColumn("n", F.expr(_pieces(tau, self_join)))
          .withColumn("edits", F.expr(f"int(floor({1 - tau!r}D * (l_len + r_len) + {EPS}D))"))
          .withColumn("i", F.explode(F.expr("sequence(1, n)")))
          .withColumn("start", F.expr(_START)).withColumn("end", F.expr(_END))
          .withColumn("shift", F.explode(F.expr("sequence(1 - i, i - 1, 2)")))
          .where("abs(l_len - r_len - shift) <= edits - i + 1 and start + shift >= 0 and end + shift <= l_len"))
    return at.select(*by, "l_key", F.col("tok").alias("l_tok"), "l_letters", "r_len", "i", F.expr("substring(tok, start + shift + 1, end - start)").alias("piece"))


def _pieces(tau: float, self_join: bool) -> str:
    """One more than the edits between a key of length r_len and its longest partner, which in a self-join is as long."""
    return f"int(floor(r_len * {2 * (1 - tau) / (1 if self_join else tau)!r}D + {EPS}D)) + 1"


# Bounds of piece i of n, as offsets from 0.
_START = "int(floor((i - 1) * r_len / n))"
_END = "int(floor(i * r_len / n))"


def _edits(tau: float) -> str:
    """The insertions and deletions that ``tau`` allows between two keys."""
    return f"int(floor({1 - tau!r}D * (length(l_tok) + length(r_tok)) + {EPS}D))"


def _within_edits(tau: float) -> Column:
    """Whether two keys are no further apart than ``tau`` allows, by a distance that is quick to find."""
    return F.expr(f"levenshtein(l_tok, r_tok, {_edits(tau)}) >= 0")


def candidate_keys(left: DataFrame, right: DataFrame, tau: float, by: Sequence[str] = (), self_join: bool = False) -> DataFrame:
    """(by..., l_key, l_tok, r_key, r_tok): the rows of the piece join; a pair may share several pieces.

    With ``self_join`` each pair of different keys comes in one order only.
    """
    if not SHORTEST <= tau <= 1:
        raise ValueError(f"pieces need a similarity threshold from {SHORTEST} to 1; below it they would be empty")
    # A key has hundreds of pieces, which Spark's estimate doesn't know: too many to broadcast.
    pairs = _left_pieces(left, tau, by, self_join).join(_right_pieces(right, tau, by, self_join).hint("merge"), [*by, "r_len", "i", "piece"])
    if self_join:
        pairs = pairs.where("r_len > length(l_tok) or l_key < r_key")
    alike = F.expr(f"bit_count(l_letters ^ r_letters) <= {_edits(tau)}")
    return pairs.where(alike & _within_edits(tau)).select(*by, "l_key", "l_tok", "r_key", "r_tok")


def matching_pairs(left: DataFrame, right: DataFrame, tau: float,
                   self_join: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """(by..., l_key, r_key, raw): every pair with similarity ``>= 100 * tau``.

    ``left`` and ``right``: (by..., key, tok), distinct on (by, key); pairs only
    form within equal ``by`` values.  With ``self_join`` only pairs with
    ``l_key < r_key`` are returned.
    """
    # Written first: else Spark moves the score into the join, which then runs many times slower on every row.
    pairs = _written(candidate_keys(left, right, tau, by, self_join).distinct(), "simjoin-pairs")
    scored = pairs.withColumn("raw", token_sort_similarity("l_tok", "r_tok")).where(F.col("raw") >= 100.0 * tau - 1e-9)
    if self_join:
        return scored.select(*by, F.least("l_key", "r_key").alias("l_key"), F.greatest("l_key", "r_key").alias("r_key"), "raw")
    return scored.select(*by, "l_key", "r_key", "raw")


def _best_per_key(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """The least (-raw, r_key) of each left key: highest similarity, ties to the smallest key."""
    best = scored.groupBy(*by, "l_key").agg(F.min("best").alias("best"))
    return best.select(*by, "l_key", "best.r_key", (-F.col("best.neg")).alias("raw"))


def _blocks(keys: DataFrame, by: Sequence[str], side: str) -> DataFrame:
    """(by..., <side>_block, <side>_blocks, <side>): keys and their tokens in blocks of about ``BLOCK_KEYS``, with the number of blocks."""
    sizes = keys.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / BLOCK_KEYS).cast("int").alias("blocks"))
    keys = keys.join(sizes, list(by)) if by else keys.crossJoin(sizes)
    return (keys.groupBy(*by, "blocks", F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"))
            .agg(F.collect_list(F.struct("key", "tok")).alias(side))
            .withColumnsRenamed({"blocks": f"{side}_blocks", "block": f"{side}_block"}))


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, l, r) of a left and a right block: each left key's best right key there."""
    for batch in batches:
        for group, left, right in zip(*(column.to_pylist() for column in batch.columns)):
            names = Names([r["key"] for r in right], [r["tok"] for r in right])
            found = [(group, x["key"], *names.nearest(x["tok"])) for x in left]
            yield pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], batch.schema.field(0).type), pa.array([f[1] for f in found]),
                pa.array([{"neg": -f[3], "r_key": f[2]} for f in found], pa.struct({"neg": pa.float64(), "r_key": pa.string()})),
                pa.array([f[4] for f in found], pa.int32())], ["group", "l_key", "best", "compared"])


def best_in_blocks(left: DataFrame, right: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., l_key, best, compared): the best right key in each block, and how many were compared to find it."""
    left, right = _blocks(left, by, "l"), _blocks(right, by, "r")
    if by:
        counts = [side.select(*by, f"{name}_blocks").distinct() for side, name in ((left, "l"), (right, "r"))]
        left, right = left.join(counts[1], list(by)), right.join(counts[0], list(by))
    else:
        left = left.crossJoin(right.select("r_blocks").distinct())
        right = right.crossJoin(left.select("l_blocks").distinct())
    # Every left block meets every right block, each two in a row that any task can take.
    left = left.withColumn("r_block", F.explode(F.expr("sequence(0, r_blocks - 1)")))
    right = right.withColumn("l_block", F.explode(F.expr("sequence(0, l_blocks - 1)")))
    met = left.join(right.hint("merge"), [*by, "l_block", "r_block"]).select(F.struct(F.lit(0).alias("_"), *by).alias("group"), "l", "r")
    group = met.schema["group"].dataType.simpleString()
    # Two blocks are few bytes, but seconds of work.
    met = met.repartition(4 * met.sparkSession.sparkContext.defaultParallelism)
    found = met.mapInArrow(_nearest, f"group {group}, l_key string, best struct<neg: double, r_key: string>, compared int")
    return found.select(*(F.col("group")[c].alias(c) for c in by), "l_key", "best", "compared")


def near_match(left: DataFrame, right: DataFrame, tau: float = NEAR, by: Sequence[str] = ()) -> DataFrame:
    """Best right key of every left key that has one at ``100 * tau`` or above: (by..., l_key, r_key, raw)."""
    pairs = matching_pairs(left, right, tau, by=by)
    return _best_per_key(pairs.select(*by, "l_key", F.struct((-F.col("raw")).alias("neg"), "r_key").alias("best")), by)


def _written(rows: DataFrame, purpose: str = "simjoin-keys") -> DataFrame:
    """Keys or pairs in a file for each core: they are few bytes, but much work."""
    return materialize(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism), purpose)


def best_match(left: DataFrame, right: DataFrame, by: Sequence[str] = (), at_least: float = 0.0) -> DataFrame:
    """Best right key for every left key: (by..., l_key, r_key, raw).

    ``left``: (by..., key, tok) distinct on (by, key); ``right`` likewise.
    Keys are compared only within equal ``by`` values, so one call links
    many independent groups (one per month, say) in the same jobs.
    ``raw`` is the unrounded similarity.  A key that shares no character with
    any right key scores 0 and gets the smallest; without right keys there are no rows.
    With ``at_least`` only keys with a partner of that similarity are returned; from
    ``SHORTEST`` on the others are then never compared at all.
    """
    left, right = (_written(side.select(*by, "key", "tok")) for side in (left, right))
    if at_least >= SHORTEST:
        return near_match(left, right, at_least, by)
    near = materialize(near_match(left, right, by=by), "simjoin-best")
    rest = left.join(near.select(*by, F.col("l_key").alias("key")), [*by, "key"], "left_anti")
    best = near.unionByName(materialize(_best_per_key(best_in_blocks(rest, right, by), by), "simjoin-best"))
    return best.where(F.col("raw") >= 100 * at_least - 1e-9)


def similar_pairs(keys: DataFrame, tau: float) -> DataFrame:
    """(key_a, key_b, raw) for every pair ``key_a < key_b`` with raw >= 100 tau.

    ``keys``: (key, tok) distinct on key.  ``tau`` is 0.7 or more.
    """
    keys = _written(keys.select("key", "tok"))
    pairs = matching_pairs(keys, keys, tau, self_join=True)
    return pairs.select(F.col("l_key").alias("key_a"), F.col("r_key").alias("key_b"), "raw")
