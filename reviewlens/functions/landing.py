"""Field splitting for the delimited lines of a landing batch.

A landing line is split at its separator wherever the separator is outside
double quotes.  An enclosed field loses its outer quotes and a doubled quote
inside it becomes one quote.  These are built-in string and array
expressions, so parsing runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for separators outside quotes while a line is split, and the
# character that spells either of the two where a line has them itself.
_MARK, _SPELL = "\u0001", "\u0002"
_ENCLOSED = r'(?s)^".*"\z'
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, separator: Column | str) -> Column:
    """Fields of a line, split outside double quotes and unquoted.

    ``separator`` is a one-character column or literal, tab or comma.  The
    result keeps empty fields and the text ``NULL``; ``field_at`` reads them
    as null.

    The line is cut at every quote; pieces with an even index lie outside
    quotes, so only their separators are replaced by a marker, and the line
    is then split at the markers.  This reads quote parity left to right, as
    a CSV reader does, and uses no recursive regex, so a field with any
    number of quotes is safe.  A marker in the line itself is spelled
    differently until the line is split.
    """
    col = _col(text)
    sep = F.lit(separator) if isinstance(separator, str) else separator
    spelled = F.replace(F.replace(col, F.lit(_SPELL), F.lit(_SPELL + "2")), F.lit(_MARK), F.lit(_SPELL + "1"))
    pieces = F.split(spelled, '"', -1)
    marked = F.transform(
        pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, sep, F.lit(_MARK))).otherwise(piece)
    )
    raw = F.split(F.array_join(marked, '"'), _MARK, -1)

    def as_stored(field: Column) -> Column:
        return F.replace(F.replace(field, F.lit(_SPELL + "1"), F.lit(_MARK)), F.lit(_SPELL + "2"), F.lit(_SPELL))

    return F.transform(raw, lambda field: unquote(as_stored(field)))


def unquote(field: Column | str) -> Column:
    """Remove enclosing quotes and undouble inner quotes."""
    col = _col(field)
    inner = F.substring(col, F.lit(2), F.length(col) - 2)
    return F.when(
        (F.length(col) >= 2) & col.rlike(_ENCLOSED),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(col)


def field_at(fields: Column | str, position: int | Column, keep_null_text: bool = False) -> Column:
    """The value of field ``position`` (0-based), or null.

    Missing trailing fields are null; so are empty fields and, unless
    ``keep_null_text`` is set, fields that read exactly ``NULL``.
    """
    value = F.get(_col(fields), position)
    if keep_null_text:
        return F.when(value != "", value)
    return F.when((value != "") & (value != "NULL"), value)


def is_decimal_text(value: Column | str) -> Column:
    """True when a text is a decimal number such as ``-96.07`` or ``4``."""
    return _col(value).rlike(_DECIMAL)


def is_int32_text(value: Column | str) -> Column:
    """True when a text is an optional sign and digits that fit 32 bits."""
    col = _col(value)
    return col.rlike(_INTEGER) & col.try_cast("int").isNotNull()
