"""Column expressions for word and cue text.

All of these are built-in Spark expressions, so they stay inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as white space: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000. Model output is cleaned with exactly this set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word whose last character is one of these ends a sentence.
SENTENCE_STOPS = (".", "?", "!")

# A word whose last character is one of these ends a phrase.
PHRASE_STOPS = (",", ".", "?", "!")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space (the set above) from both ends of a string."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def rstrip_text(c: Column | str) -> Column:
    """Remove white space (the set above) from the end of a string."""
    return F.rtrim(_col(c), F.lit(WHITESPACE))


def ends_with_any(c: Column | str, stops: tuple[str, ...] = SENTENCE_STOPS) -> Column:
    """True when the last character is one of `stops`; false for '' and null."""
    return F.coalesce(F.right(_col(c), F.lit(1)).isin(*stops), F.lit(False))


def word_count(c: Column | str) -> Column:
    """Number of pieces after splitting on single spaces, so '' counts 1."""
    return F.size(F.split(_col(c), " ", -1))


def fold_case(c: Column | str) -> Column:
    """Lower-case with full Unicode case mapping, for case-blind comparisons."""
    return F.lower(_col(c))
