"""Value expressions: strict integer parsing, text edits, state normalisation, URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Optional outer white space, an optional sign and ASCII digits, nothing else.
_STRICT_INT = r"^\s*([+-]?[0-9]+)\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(text: ColumnOrName) -> Column:
    """Integer written by ``text``, or NULL when it is not a plain 32-bit integer.

    Accepts ``' 20 '``, ``'+30'`` and ``'-3'``; decimals (``20.5``, ``20.0``),
    exponents, words, blank text and out-of-range numbers give NULL, never an error.
    """
    digits = F.regexp_extract(_col(text), _STRICT_INT, 1)
    return F.when(digits != "", digits).try_cast("int")


def is_bad_int(text: ColumnOrName) -> Column:
    """True when ``text`` is non-null and not written as an integer.

    Digits beyond the 32-bit range are an integer too, although ``to_int`` has no value
    for them.
    """
    return _col(text).isNotNull() & ~_col(text).rlike(_STRICT_INT)


def normalize_state(state: ColumnOrName) -> Column:
    """Task state with outer white space removed and lower-cased (``' Failed'`` -> ``failed``)."""
    return F.lower(F.regexp_replace(_col(state), r"(?U)^\s+|\s+$", ""))


def replace_text(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace every literal, case-sensitive occurrence of ``old`` by ``new``.

    Scans left to right without overlaps, like ``str.replace``; ``old`` is never a
    pattern, so regex characters in it are literal.
    """
    return F.replace(_col(c), F.lit(old), F.lit(new))


def add_to_column(c: ColumnOrName, delta: int) -> Column:
    """``c + delta``; NULL stays NULL, and a sum beyond the column's type gives NULL."""
    return F.try_add(_col(c), F.lit(delta))


def char_length_trailing_trimmed(c: ColumnOrName) -> Column:
    """Length in Unicode code points, not counting trailing spaces."""
    return F.char_length(F.rtrim(_col(c)))


def utf8_length(c: ColumnOrName) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(c))


def object_uri(store: ColumnOrName, bucket: ColumnOrName, key: ColumnOrName) -> Column:
    """``store://bucket/key``; for the ``file`` store ``file://`` followed by the path.

    Nothing is trimmed, escaped or case-folded. A NULL bucket outside the file store
    gives NULL.
    """
    s, b, k = _col(store), _col(bucket), _col(key)
    return F.when(s == "file", F.concat(F.lit("file://"), k)).otherwise(
        F.concat(s, F.lit("://"), b, F.lit("/"), k)
    )
