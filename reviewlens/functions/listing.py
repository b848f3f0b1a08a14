"""Expressions over listing attributes: missing markers, cities and categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text owners type when a value is missing; it is read as null.
MISSING_TEXT = "NULL"
# Categories are joined by exactly this separator.
CATEGORY_SEPARATOR = ", "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(value: Column | str) -> Column:
    """Null for null, the empty string and the literal text ``NULL``."""
    col = _col(value)
    return F.when((col != "") & (col != MISSING_TEXT), col)


def city_key(city: Column | str) -> Column:
    """The city exactly as stored, with the missing markers read as null.

    Case, surrounding spaces, commas, accents and zero-width characters are
    all part of the key, so spelling variants stay apart.
    """
    return null_if_missing(city)


def normalized_city(city: Column | str) -> Column:
    """Normal form used to find spelling variants of one city.

    Zero-width spaces are removed, surrounding white space is trimmed and the
    rest is lower-cased.  Empty results and the text ``NULL`` give null.
    """
    col = F.regexp_replace(_col(city), "\u200b", "")
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    lowered = F.lower(trimmed)
    return F.when((trimmed != "") & (trimmed != MISSING_TEXT), lowered)


def category_list(categories: Column | str) -> Column:
    """The categories of a listing as an array, split at exactly ``", "``.

    No trimming, case folding or de-duplication; empty elements are dropped and
    a null, empty or ``NULL`` value gives an empty array.
    """
    col = null_if_missing(categories)
    parts = F.split(col, F.lit(CATEGORY_SEPARATOR), -1)
    kept = F.filter(parts, lambda element: element != "")
    return F.coalesce(kept, F.array().cast("array<string>"))
