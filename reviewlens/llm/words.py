"""Words of whole Arrow batches, found and hashed with array arithmetic.

A text's words are the runs of its UTF-8 bytes that a 256-entry table does not
map to zero.  Working on a batch's bytes at once costs a few nanoseconds per
byte, where splitting each text into Python strings costs far more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, which bounds the memory
#: of the arrays below; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.random.default_rng(20240229).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Byte to word byte: zero for separators, ``A-Z`` lowered if asked."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    table[0] = 0 if 0 in separators else 255  # byte 255 never occurs in UTF-8
    return table


#: ``[^\x20\x09-\x0D]+``: everything between white space.
SPACED = byte_table(b" \t\n\x0b\x0c\r", lower=False)
SPACED_LOWER = byte_table(b" \t\n\x0b\x0c\r", lower=True)
#: Letters, digits and everything outside ASCII, in lower case.
ALPHANUMERIC_LOWER = byte_table(
    bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)), lower=True
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """Words of a slice of texts.

    ``first[i]:first[i + 1]`` are the word numbers of text ``i``; ``start`` and
    ``end`` are byte positions in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    folded: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.folded), dtype=np.int64)
        begins = np.zeros(len(self.folded), np.int64)
        begins[self.start] = self.start
        place -= np.maximum.accumulate(begins)
        weights = _WEIGHTS[place & 4095]
        if place.max() >= 4096:
            # Every further 4096 bytes of a long word get weights of their own.
            weights = np.where(place < 4096, weights, mix(weights + (place >> 12).astype(np.uint64) * _MIX) | np.uint64(1))
        return mix(np.add.reduceat(self.folded * weights, self.start))

    def text_of_word(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string array into slices of about ``limit`` bytes; nulls become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of every text of a slice from ``text_slices``."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    folded = table[data]
    inside = folded != 0
    breaks = np.ones(len(data) + 1, bool)  # no word on the left of this byte, or another text's
    np.logical_not(inside[:-1], out=breaks[1:-1]) if len(data) else None
    breaks[offsets] = True
    start = np.flatnonzero(inside & breaks[:-1])
    ends_here = np.ones(len(data), bool)
    np.logical_not(inside[1:], out=ends_here[:-1]) if len(data) else None
    closing = offsets[1:][offsets[1:] > 0] - 1
    ends_here[closing] = True
    end = np.flatnonzero(inside & ends_here) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), folded)


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` hashes from each position on (``len(hashes) - n + 1`` of them)."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total += hashes[i : i + size] * _WEIGHTS[i]
    return mix(total)


def inside_texts(first: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each position on lie in one text."""
    size = max(0, int(first[-1]) - n + 1)
    ok = np.ones(size, bool)
    if n > 1 and size:
        crossing = (first[1:-1, None] - np.arange(1, n)).ravel()
        ok[crossing[(crossing >= 0) & (crossing < size)]] = False
    return ok
