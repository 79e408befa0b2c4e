"""Scalar text steps as Spark column expressions (JVM side, inside codegen).

``strip`` follows Python's ``str.strip``: it removes exactly the characters for
which ``str.isspace`` is true, no-break spaces included, unlike Spark's ``trim``.
Arrays keep empty strings; ``first`` gives ``''`` for an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python's whitespace (str.isspace) in Java regex terms: Unicode White_Space plus
# the four information separators U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)\A{WS}+|{WS}+\z"
_RUNS = rf"(?U){WS}+"


def blank() -> Column:
    """The empty string literal (missing values are '', never null)."""
    return F.lit("")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Python's ``str.strip()``."""
    return F.regexp_replace(col_of(c), _STRIP, "")


def clean(c: Column | str) -> Column:
    """Delete every newline, collapse other whitespace runs to one space, strip."""
    no_newlines = F.regexp_replace(col_of(c), "\n", "")
    return strip(F.regexp_replace(no_newlines, _RUNS, " "))


def without_space(c: Column | str) -> Column:
    """``c`` with all white space removed."""
    return F.regexp_replace(col_of(c), _RUNS, "")


def first(arr: Column | str, default: Column | None = None) -> Column:
    """First element, or ``''`` (or ``default``) when the array is empty or null."""
    return F.coalesce(F.try_element_at(col_of(arr), F.lit(1)), blank() if default is None else default)


def last(arr: Column | str) -> Column:
    return F.coalesce(F.try_element_at(col_of(arr), F.lit(-1)), blank())


def strip_each(arr: Column | str) -> Column:
    return F.transform(col_of(arr), strip)


def join(arr: Column | str, sep: str, each=None) -> Column:
    """Join an array with ``sep``; ``each`` is applied to every element first."""
    a = col_of(arr)
    if each is not None:
        a = F.transform(a, each)
    return F.coalesce(F.array_join(a, sep), blank())


def drop_last(arr: Column | str) -> Column:
    a = col_of(arr)
    return F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0)))


def non_blank(arr: Column | str) -> Column:
    return F.filter(col_of(arr), lambda x: x != "")


def regex_all(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Every capture of a Python-style pattern in raw text, in order.

    ``(?d)`` makes ``.`` stop only at ``\\n``, as in Python; ``(?U)`` makes ``\\s``
    Unicode-aware, as in Python.
    """
    return F.regexp_extract_all(col_of(c), F.lit("(?dU)" + pattern), F.lit(group))


def regex_first(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First capture, or null when the pattern does not match at all."""
    return F.try_element_at(regex_all(c, pattern, group), F.lit(1))


XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def xml_unescape(c: Column | str) -> Column:
    """Decode the five predefined XML entities (``&amp;`` last, so nothing decodes twice)."""
    out = col_of(c)
    for ent, ch in XML_ENTITIES:
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def clean_text(df: DataFrame, column: str, into: str = "cleaned") -> DataFrame:
    """Adds ``into``: ``column`` with newlines deleted, whitespace runs collapsed, stripped."""
    return df.withColumn(into, clean(column))
