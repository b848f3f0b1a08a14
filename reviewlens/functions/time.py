"""Review times are stored as epoch seconds in UTC, written as text.

Most values look like ``1347033511.000000``; some have no fraction, some end
in ``.999999`` and a few are empty or not numbers at all.  The review time is
the integer written before the first ``.``: it is truncated, never rounded, so
``1356998399.999999`` stays in 2012.  Anything that is not an integer gives
null, as does a number of seconds outside the years 1 to 9999, which no date
can show (milliseconds stored by mistake, for example).

Wall-clock values are built by adding seconds to a ``TIMESTAMP_NTZ`` epoch, so
the session time zone (and its daylight-saving gaps) never moves a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"
# First second of year 1 and last second of year 9999.
_FIRST, _LAST = -62135596800, 253402300799


def epoch_seconds(stored: Column | str) -> Column:
    """Whole epoch seconds from the stored text, or null."""
    col = F.col(stored) if isinstance(stored, str) else stored
    head = F.substring_index(col, ".", 1)
    seconds = F.when(head.rlike(_INTEGER), head.try_cast("long"))
    return F.when(seconds.between(_FIRST, _LAST), seconds)


def utc_timestamp(seconds: Column | str) -> Column:
    """UTC wall-clock time of an epoch second as ``TIMESTAMP_NTZ``."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", col, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_utc(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` for a whole-second ``TIMESTAMP_NTZ``.

    Casting to text and replacing the space avoids ``date_format``, which
    re-interprets the value in the session zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.replace(col.cast("string"), F.lit(" "), F.lit("T"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a ``TIMESTAMP_NTZ`` as a 64-bit integer."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.year(col).cast("long")
