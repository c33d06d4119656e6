"""Name keys used to link people across sources.

``name_key`` is the matching key of the linker: lower case, generational
suffixes removed, everything but ``a-z``, ``0-9`` and the space deleted, runs
of spaces collapsed.  It is applied once and is not idempotent (``J.R. Smith``
gives ``jr smith``; a second pass would give ``smith``).

``join_key`` is the looser key of the financials join: lower case with outer
white space removed, nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generational suffixes deleted as whole words, wherever they stand:
# jr, jr., sr, sr., ii, iii, iv, v.  Word boundaries are Unicode-aware
# ((?U)), so an accented letter is part of a word on every JVM version.
SUFFIX_PATTERN = r"(?U)\b(jr\.?|sr\.?|ii|iii|iv|v)\b"
# Characters kept in a name key.
NON_KEY_CHARS = r"[^a-z0-9 ]"
# Characters that count as outer white space when a key is stripped: the
# ASCII blanks and separators plus the Unicode spaces.
WHITESPACE_CLASS = (r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space, tabs and Unicode blanks included."""
    return F.regexp_replace(_col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def name_key(c: Column | str) -> Column:
    """Normalised matching key of a person name (null stays null)."""
    s = F.lower(_col(c))
    s = F.regexp_replace(s, SUFFIX_PATTERN, "")
    s = F.regexp_replace(s, NON_KEY_CHARS, "")
    return F.trim(F.regexp_replace(s, " {2,}", " "))


def token_key(key: Column | str) -> Column:
    """Words of a name key sorted by code point and joined by single spaces."""
    k = _col(key)
    return F.when(k == "", F.lit("")).otherwise(
        F.array_join(F.array_sort(F.split(k, " ")), " "))


def join_key(c: Column | str) -> Column:
    """Financials join key: lower case, outer white space removed."""
    return strip_ws(F.lower(_col(c)))
