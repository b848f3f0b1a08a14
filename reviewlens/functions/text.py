"""Review bodies are stored as base64 of UTF-8 text.

The stored values are not always clean: some use the url-safe alphabet
(``-`` and ``_``), some carry padding or CRLF breaks every 76 characters, some
are junk, and some decode to bytes that are not valid UTF-8.  The decoding
rule is therefore:

1. read ``-`` as ``+`` and ``_`` as ``/``;
2. drop every other character outside the 64 base64 letters (line breaks,
   ``=`` padding, stray punctuation);
3. decode with padding optional; a length that leaves one character over
   (``a``) cannot be decoded and gives null, as does a null body;
4. read the bytes as UTF-8, replacing each maximal invalid sequence with
   U+FFFD.

Lengths are counted in Unicode code points, so an emoji counts once.
Everything stays inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 64 letters of the standard base64 alphabet, as a regex class.
_NOT_BASE64 = "[^A-Za-z0-9+/]"
# A body made only of letters of either alphabet, then optional padding.
_CLEAN_BODY = r"^[A-Za-z0-9+/_-]*=*\z"


def decoded_text(body: Column | str) -> Column:
    """Decode a base64 review body into text following the rule above.

    Most bodies are clean base64; a match-only check lets them skip the
    character-stripping rewrite, which is several times slower.  Both paths
    give the same result.
    """
    col = F.col(body) if isinstance(body, str) else body
    # translate deletes '=' (it has no replacement) and maps the url-safe letters.
    fast = F.translate(col, "-_=", "+/")
    slow = F.regexp_replace(F.translate(col, "-_", "+/"), _NOT_BASE64, "")
    letters = F.when(col.rlike(_CLEAN_BODY), fast).otherwise(slow)
    raw = F.try_to_binary(letters, F.lit("base64"))
    return F.make_valid_utf8(raw.cast("string"))


def text_length(text: Column | str) -> Column:
    """Length of a text in Unicode code points, as a 64-bit integer."""
    col = F.col(text) if isinstance(text, str) else text
    return F.length(col).cast("long")
