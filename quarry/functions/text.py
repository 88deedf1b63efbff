"""Column expressions for cleaning text the way the word and line jobs need it.

Every function maps Columns to a Column, so it runs inside the JVM under whole-stage
code generation and can be chained freely in ``select``/``filter``. The character
classes are Java regular expressions, which is what Spark's ``rlike`` and
``regexp_replace`` evaluate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed by the word jobs, compared case-sensitively.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into",
    "is", "it", "no", "not", "of", "on", "or", "such", "that", "the", "their", "then",
    "there", "these", "they", "this", "to", "was", "will", "with",
)

# Characters deleted from tokens: ASCII punctuation plus em dash and curly quotes.
PUNCTUATION_PATTERN = r"[\p{Punct}—”“’‘]+"

# Control characters and space, the set a classic string trim strips from both ends.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# A character that is not white space by Java's definition: U+2003, tab and CR are
# white space, the no-break space U+00A0 is not.
_NON_WHITESPACE = r"\P{javaWhitespace}"

_ALL_DECIMAL_DIGITS = r"\A\p{Nd}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 from both ends.

    ``F.trim`` only removes spaces, so tabs and carriage returns would survive it.
    """
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or holds only white space (Java's definition)."""
    return ~_col(c).rlike(_NON_WHITESPACE)


def is_not_blank(c: Column | str) -> Column:
    """True when the text holds at least one character that is not white space."""
    return _col(c).rlike(_NON_WHITESPACE)


def split_on_space(c: Column | str) -> Column:
    """Split on each single space; runs of spaces give empty pieces, tabs stay inside."""
    return F.split(_col(c), " ", -1)


def strip_punctuation(c: Column | str) -> Column:
    """Delete ASCII punctuation, em dashes and curly quotes (``don’t`` becomes ``dont``)."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, "")


def is_stop_word(c: Column | str, words=STOP_WORDS, case_sensitive: bool = True) -> Column:
    """True when the token is one of ``words``; case-sensitive unless told otherwise."""
    col = _col(c)
    if case_sensitive:
        return col.isin(list(words))
    return F.lower(col).isin([w.lower() for w in words])


def is_all_digits(c: Column | str) -> Column:
    """True when the token is made only of Unicode decimal digits (and is not empty)."""
    return _col(c).rlike(_ALL_DECIMAL_DIGITS)


def lowercase(c: Column | str) -> Column:
    """Lower-case with Unicode case mapping."""
    return F.lower(_col(c))


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points of the text (``length`` counts characters, not bytes)."""
    return F.length(_col(c))
