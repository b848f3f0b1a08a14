"""Find passages of benchmark items in documents.

Items are cut into windows of consecutive words.  All windows are searched at
once with Wu and Manber's method over words instead of characters: a table
tells from the two words at the end of the current position how far the search
may jump, a bucket per word pair names the windows that could end there, and
comparing all words settles it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns, lists
from reviewlens.llm.words import ALPHANUMERIC_LOWER, chain, find_words, inside_texts, text_slices
from reviewlens.session import shared_dir

#: Benchmark words searched for in one pass over the documents.  Larger
#: benchmarks take more passes, so what a task holds stays the same.
PASS_WORDS = 500_000
#: Positions that one lane of the search walks through.
LANE = 64
_TABLE_BITS = 18

OVERLAP = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_ranges", T.ArrayType(T.IntegerType())),
        T.StructField("hit_items", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class Patterns:
    """Distinct windows of one length with their shift table and buckets."""

    words: np.ndarray  # one row per window, ordered by the hash of its last words
    suffix: np.ndarray
    shift: np.ndarray
    item_first: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, items: np.ndarray) -> Patterns:
        length = words.shape[1]
        block = min(2, length)
        names = chain(words.ravel(), length)[::length]
        order = np.lexsort((items, names))
        names, items, words = names[order], items[order], words[order]
        new = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        ends = np.r_[new[1:], len(names)]
        suffix = _blocks(words[new], length - block, block)
        by = np.argsort(suffix, kind="stable")
        shift = np.full(1 << _TABLE_BITS, length - block + 1, np.uint8 if length < 250 else np.int32)
        for at in range(length - block + 1):
            np.minimum.at(shift, _slots(_blocks(words[new], at, block)), length - block - at)
        counts = (ends - new)[by]
        taken = np.concatenate([np.arange(a, b) for a, b in zip(new[by], ends[by])])
        return cls(words[new][by], suffix[by], shift, np.r_[0, np.cumsum(counts)], items[taken])

    def search(self, words: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, window number) of every occurrence; ``valid`` marks positions inside one text."""
        length = self.words.shape[1]
        block = min(2, length)
        at = np.arange(0, len(valid), LANE)
        stop = np.minimum(at + LANE, len(valid))
        places: list[np.ndarray] = []
        while len(at):
            jump = self.shift[_slots(_blocks(words, at + length - block, block))]
            places.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        place = np.concatenate(places) if places else np.zeros(0, np.int64)
        place = place[valid[place]]
        ends = _blocks(words, place + length - block, block)
        low, high = np.searchsorted(self.suffix, ends), np.searchsorted(self.suffix, ends, side="right")
        place, low, high = place[high > low], low[high > low], high[high > low]
        size = high - low
        window = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        place = np.repeat(place, size)
        for i in range(length):
            same = words[place + i] == self.words[window, i]
            place, window = place[same], window[same]
        return place, window


def _blocks(words: np.ndarray, at, size: int) -> np.ndarray:
    """Hash of ``size`` words from ``at`` on: a column of a matrix, or positions of a vector."""
    first, last = (words[:, at], words[:, at + size - 1]) if words.ndim == 2 else (words[at], words[at + size - 1])
    return first * np.uint64(0xD6E8FEB86659FD93) + (last ^ (last >> np.uint64(31)))


def _slots(blocks: np.ndarray) -> np.ndarray:
    return ((blocks ^ (blocks >> np.uint64(33))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def _passes(benchmark: DataFrame, item_col: str, text_col: str, window: int, limit: int) -> Iterator[tuple[list[Patterns], list[str]]]:
    """The benchmark's windows by length, in parts of about ``limit`` words, with the ids of each part."""
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")), F.col(text_col).cast("string"))
    names: list[str] = []
    found: dict[int, list] = {}
    size = 0

    def build():
        return [Patterns.build(np.concatenate([w for w, _ in x]), np.concatenate([i for _, i in x])) for x in found.values()], names

    for name, text in rows.toLocalIterator():
        for _, part in text_slices(pa.array([text], pa.string())):
            hashes = find_words(part, ALPHANUMERIC_LOWER).hashes()
        if not len(hashes):
            continue
        length = min(window, len(hashes))
        windows = np.lib.stride_tricks.sliding_window_view(hashes, length)
        found.setdefault(length, []).append((windows, np.full(len(windows), len(names))))
        names.append(name)
        size += len(hashes)
        if size >= limit:
            yield build()
            names, found, size = [], {}, 0
    if names:
        yield build()


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of a benchmark item.

    Words are runs of letters, digits and characters outside ASCII, compared in
    lower case (``A-Z`` only).  A passage is ``window`` consecutive words of an
    item, or all words of a shorter item.  Adds ``n_words``, ``hit_ranges``
    (begin and end word numbers of the marked stretches, in turn) and
    ``hit_items`` (distinct ids of the items found, as strings).

    A null or empty text has no words and no hits; items without words are
    never found; rows that share an item id count as one item, and a null id
    reads as an empty one.  Columns of ``docs`` with the added names are
    replaced, all others are kept.
    """
    spark = docs.sparkSession
    out = docs
    earlier = False
    for patterns, names in _passes(benchmark, item_col, item_text_col, window, pass_words):
        if earlier:
            shared_dir(spark)
            out = out.checkpoint()
        out = _search(spark, out, text_col, patterns, names, earlier)
        earlier = True
    return out if earlier else _search(spark, out, text_col, [], [], False)


def _search(spark: SparkSession, docs: DataFrame, text_col: str, patterns: list[Patterns], names: list[str], earlier: bool) -> DataFrame:
    sent = spark.sparkContext.broadcast((patterns, names))

    def prepare():
        patterns, names = sent.value

        def work(batch: pa.RecordBatch) -> list:
            n_words = np.zeros(batch.num_rows, np.int64)
            ranges: list[np.ndarray] = []
            items: list[list[str]] = []
            for at, texts in text_slices(batch.column(text_col)):
                words = find_words(texts, ALPHANUMERIC_LOWER)
                n_words[at : at + len(texts)] = np.diff(words.first)
                before = [batch.column(c).slice(at, len(texts)).to_pylist() for c in ("hit_ranges", "hit_items")] if earlier else None
                for spans, hits in _hits(words.hashes(), words.first, patterns, before):
                    ranges.append(spans)
                    items.append(sorted({names[i] for i in hits[0]} | set(hits[1])))
            flat = np.concatenate(ranges).astype(np.int32) if ranges else np.zeros(0, np.int32)
            return [pa.array(n_words), lists(pa.array(flat), np.array([len(r) for r in ranges])), pa.array(items, pa.list_(pa.string()))]

        return work

    return add_columns(docs, text_col, OVERLAP, prepare)


def _hits(hashes: np.ndarray, first: np.ndarray, patterns: list[Patterns], before) -> Iterator[tuple[np.ndarray, tuple]]:
    """Marked ranges and found items of each text of a slice."""
    texts = len(first) - 1
    edge = np.zeros(len(hashes) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for group in patterns:
        length = group.words.shape[1]
        place, window = group.search(hashes, inside_texts(first, length))
        np.add.at(edge, place, 1)
        np.add.at(edge, place + length, -1)
        text = np.searchsorted(first, place, side="right") - 1
        for t, w in zip(text.tolist(), window.tolist()):
            items.setdefault(t, set()).update(group.items[group.item_first[w] : group.item_first[w + 1]].tolist())
    if before:
        for t, spans in enumerate(before[0]):
            for a, b in zip(spans[::2], spans[1::2]):
                edge[first[t] + a] += 1
                edge[first[t] + b] -= 1
    hit = np.cumsum(edge[:-1]) > 0
    for t in range(texts):
        if t not in items and not (before and before[0][t]):
            yield np.zeros(0, np.int64), ((), before[1][t] if before else ())
            continue
        own = np.r_[False, hit[first[t] : first[t + 1]], False]
        yield np.flatnonzero(own[1:] != own[:-1]), (items.get(t, ()), before[1][t] if before else ())


def contamination(docs: DataFrame, share: float = 0.05) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: hit words are at least ``share`` of all words."""
    pairs = F.transform(F.col("hit_ranges"), lambda x, i: F.when(i % 2 == 0, -x).otherwise(x).cast("long"))
    n_hit = F.aggregate(pairs, F.lit(0).cast("long"), lambda a, x: a + x)
    return docs.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(9,6)"))
    )
