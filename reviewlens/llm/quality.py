"""Score how well-formed texts are, learned from labelled documents.

The model is a generalised additive one: every measure of a text has a lookup
table over its value range, a few pairs of measures have a two-way table, and
the score is the logistic of the sum.  Shallow trees boosted in turn, one
measure after the other, fill the tables, so a table can be read and drawn.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns, lists
from reviewlens.llm.words import SPACED, find_words, text_slices

#: Labelled documents that a model is fitted on; more are hardly better.
FIT_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6

MEASURES = (
    "log_words",
    "word_length",
    "capital_letters",
    "symbols",
    "exclamations",
    "digits",
    "sentence_marks",
    "line_breaks",
    "outside_ascii",
    "repeated_next",
    "distinct_words",
    "capitalised_words",
    "short_words",
)


def _bytes_of(chars: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars.encode())] = 1
    return table


_CAPITAL = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL + _bytes_of("abcdefghijklmnopqrstuvwxyz")
_COUNTED = [_CAPITAL, _LETTER, _bytes_of("#$%&*|<>{}[]@^~=_+/\\"), _bytes_of("!"), _bytes_of("0123456789"), _bytes_of(".,;:?"), _bytes_of("\n")]
_HIGH = np.r_[np.zeros(128, np.uint8), np.ones(128, np.uint8)]


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text of a slice from ``text_slices``; zeros without words."""
    words = find_words(texts, SPACED)
    out = np.zeros((len(texts), len(MEASURES)), np.float64)
    n = np.diff(words.first)
    full = np.flatnonzero(n)
    if not len(full):
        return out
    begins = words.first[full]
    from_byte = words.start[begins]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, from_byte, dtype=np.int32).astype(np.float64)

    def per_word(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, begins, dtype=np.int64) / n[full]

    capital, letter, *counts = [per_text(t[words.data]) for t in (*_COUNTED, _HIGH)]
    length = words.end - words.start
    size = np.add.reduceat(length, begins).astype(np.float64)
    hashes = words.hashes()
    same_next = np.r_[hashes[1:] == hashes[:-1], False]
    same_next[words.first[1:][n > 0] - 1] = False
    text = words.text_of_word()
    order = np.lexsort((hashes, text))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])]
    distinct = np.add.reduceat(new, begins, dtype=np.int64)
    out[full] = np.column_stack(
        [
            np.log1p(n[full]),
            size / n[full],
            capital / np.maximum(letter, 1),
            *(c / size for c in counts),
            per_word(same_next),
            distinct / n[full] ** 0.8,  # long texts repeat words naturally
            per_word(_CAPITAL[words.data[words.start]]),
            per_word(length <= 3),
        ]
    )
    return out


@dataclass
class AdditiveModel:
    """Cut points and lookup tables per measure and per pair of measures."""

    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    base: float
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)])

    def _coarse(self, bins: np.ndarray, pair: tuple[int, int]) -> np.ndarray:
        a, b = (bins[:, i] * PAIR_BINS // (len(self.cuts[i]) + 1) for i in pair)
        return a * PAIR_BINS + b

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of the positive label for rows of measures."""
        bins = self._bins(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for pair, table in zip(self.pairs, self.pair_tables):
            total += table[self._coarse(bins, pair)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rounds: int = 120, rate: float = 0.15) -> AdditiveModel:
        """Boost trees of up to four leaves measure by measure, then four-leaf trees over the best pairs."""
        share = np.linspace(0, 1, BINS + 1)[1:-1]
        cuts = [np.unique(np.quantile(x[:, i], share)) if len(x) else np.zeros(0) for i in range(x.shape[1])]
        # Without labels nothing speaks against a text; with few, one of each label is assumed.
        base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))) if len(y) else 30.0
        model = cls(cuts, [np.zeros(len(c) + 1) for c in cuts], base)
        if not 0 < y.sum() < len(y):
            return model
        bins = model._bins(x)
        total = np.full(len(y), base)
        for _ in range(rounds):
            for i, table in enumerate(model.tables):
                step = rate * _tree(*_sums(bins[:, i], len(table), y, total), depth=2)
                table += step
                total += step[bins[:, i]]
        gains = []
        for pair in combinations(range(x.shape[1]), 2):
            gradient, weight = _sums(model._coarse(bins, pair), PAIR_BINS**2, y, total)
            gains.append((float((gradient**2 / (weight + 1)).sum()), pair))
        model.pairs = [pair for _, pair in sorted(gains, reverse=True)[:PAIRS]]
        model.pair_tables = [np.zeros(PAIR_BINS**2) for _ in model.pairs]
        cells = [model._coarse(bins, pair) for pair in model.pairs]
        for _ in range(rounds // 3):
            for cell, table in zip(cells, model.pair_tables):
                step = rate * _quadrants(*_sums(cell, PAIR_BINS**2, y, total))
                table += step
                total += step[cell]
        return model


def _sums(cell: np.ndarray, cells: int, y: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic gradient and curvature per cell."""
    p = 1 / (1 + np.exp(-total))
    return np.bincount(cell, y - p, cells), np.bincount(cell, p * (1 - p), cells)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value per bin of the tree that splits the bins ``depth`` times where it gains most."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    if depth and len(g) > 1:
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        at = int(np.argmax(gain)) + 1
        if gain[at - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-9:
            return np.r_[_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)]
    return np.full(len(g), g[-1] / (w[-1] + 1))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Value per cell of the tree that cuts both axes of a square grid once."""
    g, w = (np.pad(v.reshape(PAIR_BINS, PAIR_BINS).cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (gradient, weight))
    best, values = -1.0, np.zeros((PAIR_BINS, PAIR_BINS))
    for a in range(1, PAIR_BINS):
        for b in range(1, PAIR_BINS):
            parts = [np.array([v[a, b], v[a, -1] - v[a, b], v[-1, b] - v[a, b], v[-1, -1] - v[a, -1] - v[-1, b] + v[a, b]]) for v in (g, w)]
            gain = float((parts[0] ** 2 / (parts[1] + 1)).sum())
            if gain > best:
                leaf = parts[0] / (parts[1] + 1)
                best = gain
                values[:a, :b], values[:a, b:], values[a:, :b], values[a:, b:] = leaf
    return values.ravel()


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no model learns from, chosen by the id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    fit_rows: int = FIT_ROWS,
) -> AdditiveModel:
    """Learn from the labelled documents that are not held out.

    At most ``fit_rows`` of them are used, chosen by a hash of their id, so the
    choice neither depends on how the tables are split nor leans on any group.
    Rows with a null id or label teach nothing.  Only the text is measured.
    """
    known = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_y"))
        .where(F.col("_id").isNotNull() & F.col("_y").isNotNull() & ~held_out(F.col("_id")))
        .orderBy(F.xxhash64("_id"), "_id", "_y")
        .limit(fit_rows)
    )
    # ``fit_rows`` bounds the broadcast.
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(known), "_id")
    got = _measured(rows, "_text").select("_id", "_y", "_measures").toPandas().sort_values(["_id", "_y"])
    x = np.stack(got["_measures"].to_list()) if len(got) else np.zeros((0, len(MEASURES)))
    return AdditiveModel.fit(x, (got["_y"].to_numpy(np.float64) > 0.5).astype(np.float64))


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    def prepare():
        def work(batch: pa.RecordBatch) -> list:
            x = np.concatenate([measure(t) for _, t in text_slices(batch.column(text_col))])
            return [lists(pa.array(x.ravel()), np.full(len(x), x.shape[1]))]

        return work

    return add_columns(docs, text_col, T.StructType([T.StructField("_measures", T.ArrayType(T.DoubleType()))]), prepare)


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """Add ``score``: the chance, from 0 to 1, that a text is well-formed.

    Null and empty texts, which have no words, get the score that the model
    gives to texts whose measures are all zero.  An existing ``score`` column
    is replaced, all others are kept.
    """

    def prepare():
        def work(batch: pa.RecordBatch) -> list:
            return [pa.array(np.concatenate([model.score(measure(t)) for _, t in text_slices(batch.column(text_col))]))]

        return work

    return add_columns(docs, text_col, T.StructType([T.StructField("score", T.DoubleType())]), prepare)
