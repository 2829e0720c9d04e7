"""Category-tag normalisation as built-in string and higher-order functions.

``categories_en`` is a comma-separated list, general to specific.  A piece is
trimmed, loses a leading ``en:`` (any case), has dashes turned into spaces, is
lower-cased, has white-space runs collapsed to one space and is trimmed again.
Empty pieces are dropped, and so is a tag already seen earlier in the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# White space in the Unicode sense (no-break and ideographic spaces included).
WS = r"(?U)\s"


def normalise_tag(piece: Column) -> Column:
    t = F.regexp_replace(piece, rf"^{WS}+|{WS}+$", "")
    t = F.regexp_replace(t, r"(?i)^en:", "")
    t = F.translate(t, "-", " ")
    t = F.lower(t)
    t = F.regexp_replace(t, rf"{WS}+", " ")
    return F.regexp_replace(t, r"^ | $", "")


def category_tags(categories: Column) -> Column:
    """The row's kept tags in order of appearance (``array<string>``; null stays null)."""
    pieces = F.split(categories, ",", -1)
    tags = F.filter(F.transform(pieces, normalise_tag), lambda t: t != F.lit(""))
    return F.array_distinct(tags)


def _kept(categories: Column) -> Column:
    return F.filter(F.transform(F.split(categories, ",", -1), normalise_tag), lambda t: t != F.lit(""))


def top_tag(categories: Column) -> Column:
    """The first kept tag, or null when the row has none."""
    return F.get(_kept(categories), 0)


def last_tag(categories: Column) -> Column:
    """The last kept tag, or null when the row has none."""
    return F.get(F.reverse(_kept(categories)), 0)
