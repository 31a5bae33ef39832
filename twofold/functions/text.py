"""String expressions for n-gram text and tab-separated files.

N-grams are opaque, case-sensitive strings compared byte for byte (Spark's
default UTF8_BINARY collation).  Nothing here normalises case, spaces or
Unicode forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token of document text: a maximal run of characters other than
# space, TAB, LF and CR.
TOKEN_PATTERN = r"[^ \t\n\r]+"

# A plain non-negative base-10 integer: ASCII digits only, no sign, space,
# point or exponent.
PLAIN_UINT_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_uint64(text: Column | str) -> Column:
    """True when ``text`` is digits only and fits in a signed 64-bit long."""
    t = _col(text)
    return F.coalesce(t.rlike(PLAIN_UINT_PATTERN) & t.try_cast("bigint").isNotNull(), F.lit(False))


def tab_fields(line: Column | str) -> Column:
    """Split a line on TAB and drop trailing empty fields (Java ``split``)."""
    return F.split(F.regexp_replace(_col(line), r"\t+\z", ""), "\t", -1)


def context_parts(ngram: Column | str) -> Column:
    """Words of an n-gram: trailing spaces removed, split on each single space.

    Leading and doubled spaces give empty words, which are kept.
    """
    return F.split(F.rtrim(_col(ngram)), " ", -1)


def word_count(ngram: Column | str) -> Column:
    """Number of words as in :func:`context_parts`; an all-space n-gram has 0."""
    trimmed = F.rtrim(_col(ngram))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, " ", -1)))


def has_tab(text: Column | str) -> Column:
    return F.instr(_col(text), "\t") > 0


def has_line_break(text: Column | str) -> Column:
    t = _col(text)
    return (F.instr(t, "\n") > 0) | (F.instr(t, "\r") > 0)


def java_double_text(p: Column | str) -> Column:
    """A double as Java prints it: ``0.0``, ``0.0125``, ``1.0E-7``.

    Spark's double-to-string cast follows ``Double.toString``: plain decimal
    for 1e-3 <= |p| < 1e7, otherwise mantissa, ``E`` and exponent.
    """
    return _col(p).cast("string")
