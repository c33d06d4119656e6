"""Token-sorted name similarity as JVM column expressions.

The similarity of two name keys is ``200 * L / (len ta + len tb)`` where
``ta`` and ``tb`` are the keys with their words sorted (so word order never
matters) and ``L`` is the length of their longest common subsequence.  It is 0
when both strings are empty.  The integer score rounds half to even.

``L`` is computed with the bit-parallel LCS recurrence (Hyyro 2004): one
64-bit word holds the state for a string of up to 62 characters, and each
character of the other string costs one map lookup and four bit operations.
When both strings are longer than 62 characters a row-by-row dynamic
programming table is used instead.  Everything is built from SQL higher-order
functions (``aggregate``, ``transform``), so no Python runs per row; the
expressions are written as SQL text so that building a plan costs one parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest string whose LCS state fits one signed 64-bit word without overflow.
MAX_BITPARALLEL = 62


def _chars_sql(s: str) -> str:
    return f"(CASE WHEN length({s}) = 0 THEN CAST(array() AS array<string>) ELSE split({s}, '') END)"


def _bitparallel_sql(a: str, masks_b: str, len_b: str) -> str:
    full = f"(shiftleft(1L, {len_b}) - 1)"
    per_char = f"transform({_chars_sql(a)}, c -> coalesce(try_element_at({masks_b}, c), 0L))"
    return (f"({len_b} - bit_count(aggregate({per_char}, {full}, "
            f"(v, m) -> ((v + (v & m)) | (v & ~m)) & {full})))")


def _table_sql(a: str, b: str) -> str:
    bs = _chars_sql(b)
    n = f"length({b})"
    row = (f"aggregate(sequence(1, {n}), array(0), (cur, j) -> concat(cur, array("
           f"IF(get({bs}, j - 1) = c, get(prev, j - 1) + 1, greatest(get(prev, j), get(cur, j - 1))))))")
    return f"get(aggregate({_chars_sql(a)}, array_repeat(0, {n} + 1), (prev, c) -> {row}), {n})"


def _lcs_sql(a: str, b: str, masks_a: str, masks_b: str) -> str:
    return (f"CASE WHEN length({b}) <= {MAX_BITPARALLEL} THEN {_bitparallel_sql(a, masks_b, f'length({b})')} "
            f"WHEN length({a}) <= {MAX_BITPARALLEL} THEN {_bitparallel_sql(b, masks_a, f'length({a})')} "
            f"ELSE {_table_sql(a, b)} END")


def similarity_sql(a: str, b: str, masks_a: str, masks_b: str) -> str:
    """Unrounded similarity as SQL text, for use inside a lambda over an array of strings."""
    total = f"(length({a}) + length({b}))"
    return f"IF({total} = 0, 0.0D, 200.0D * ({_lcs_sql(a, b, masks_a, masks_b)}) / {total})"


def rounded_score(raw: Column) -> Column:
    """Integer score, rounding half to even."""
    return F.bround(raw, 0).cast("int")


def token_sort_similarity(df_a: str, df_b: str) -> Column:
    """Similarity of two token-sorted key columns; the masks are bound to a variable, so each pair computes them once.

    The first one's masks are needed only where the second is too long for a word.
    """
    masks_a = f"CASE WHEN length({df_b}) > {MAX_BITPARALLEL} THEN {position_masks_sql(df_a)} END"
    masks = f"array(named_struct('a', {masks_a}, 'b', {position_masks_sql(df_b)}))"
    return F.expr(f"transform({masks}, m -> {similarity_sql(df_a, df_b, 'm.a', 'm.b')})[0]")


def position_masks_sql(s: str) -> str:
    cs = _chars_sql(s)
    return (f"CASE WHEN length({s}) = 0 THEN CAST(map() AS map<string,bigint>) ELSE "
            f"map_from_arrays(array_distinct({cs}), transform(array_distinct({cs}), c -> "
            f"aggregate(sequence(0, length({s}) - 1), 0L, "
            f"(acc, i) -> acc | IF(substring({s}, i + 1, 1) = c, shiftleft(1L, i), 0L)))) END")
