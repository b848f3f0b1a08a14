"""Topics of texts, learned as latent Dirichlet allocation.

The topics are refined in passes over all texts.  In a pass every task fits the
mixture of each of its texts to the topics as they stand and adds up how often
each word was used for each topic; Spark sums these tables over all tasks.  Only
one number per word column and topic lives on the Spark driver.

Fitting a mixture repeats one update until it settles, which takes hundreds of
repeats while the topics are still alike.  Here each pair of updates is carried
on in its direction (squared extrapolation), which settles where the updates do
after far fewer of them, and the texts of a batch are fitted side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Weight of pass n among the passes before it: (OFFSET + n) ** -DECAY.
OFFSET, DECAY = 1024, 0.51
#: A mixture has settled when an update moves its word counts by less than this on average.
SETTLED = 1e-3
#: After so many extrapolations only plain updates follow, which always settle.
EXTRAPOLATIONS = 100
#: Words times texts that are fitted side by side, few enough for a processor's cache.
CELLS = 20_000


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / (y * y)
    tail = r * (1 / 12 - r * (1 / 120 - r / 252))
    # The sum of 1 / (x + i) for i from 0 to 5, two at a time.
    p = x * (x + 5)
    return np.log(y) - 0.5 / y - tail - (2 * x + 5) * (1 / p + 1 / (p + 4) + 1 / (p + 6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / (y * y)
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + r / 2 + r / y * (1 / 6 - r * (1 / 30 - r / 42))


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Expected logarithms of the shares that a Dirichlet distribution gives, by row."""
    return _digamma(counts) - _digamma(counts.sum(-1, keepdims=True))


@dataclass
class Topics:
    """``usage``: how often each word column (row) serves each topic; ``prior``: each topic's weight in a text without words."""

    usage: np.ndarray
    prior: np.ndarray

    @classmethod
    def unlearned(cls, spark: SparkSession, topics: int, word_columns: int, seed: int) -> Topics:
        """The topics that Spark's own LDA starts from with this seed; it asks for a text to see the number of columns."""
        text = spark.createDataFrame([(Vectors.sparse(word_columns, {0: 1.0}),)], ["features"])
        start = LDA(k=topics, maxIter=0, seed=seed, optimizer="online").fit(text)
        return cls(start.topicsMatrix().toArray(), np.full(topics, 1 / topics))

    def word_weights(self) -> np.ndarray:
        return np.exp(_log_shares(self.usage.T)).T.copy()

    def learn(self, used: np.ndarray, log_shares: np.ndarray, step: int) -> Topics:
        """The topics after pass ``step``, which found ``used`` and these mean log shares of topics."""
        weight = (OFFSET + step) ** -DECAY
        usage = (1 - weight) * self.usage + weight * (used + 1 / len(self.prior))
        # One Newton step towards the likeliest prior.
        slope = log_shares - _log_shares(self.prior)
        bend = -_trigamma(self.prior)
        shared = (slope / bend).sum() / (1 / _trigamma(self.prior.sum()) + (1 / bend).sum())
        prior = self.prior - weight * (slope - shared) / bend
        return Topics(usage, prior if (prior > 0).all() else self.prior)


def _fit(weights: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Words of each text by topic, plus the prior; ``weights`` is text x word x topic."""
    out = np.empty((len(counts), len(prior)))
    live = np.arange(len(counts))
    at = prior + counts.sum(1, keepdims=True) / len(prior)
    turn = 0
    while len(live):
        first = _update(at, weights, counts, prior)
        second = _update(first, weights, counts, prior)
        out[live] = second
        moving = np.abs(second - first).mean(1) >= SETTLED
        step = first - at
        bend = second - first - step
        reach = np.sqrt((step * step).sum(1) / np.maximum((bend * bend).sum(1), 1e-300))[:, None]
        reach = np.maximum(reach, 1) if turn < EXTRAPOLATIONS else np.ones_like(reach)
        at = np.maximum(at + 2 * reach * step + reach * reach * bend, prior)
        at *= second.sum(1, keepdims=True) / at.sum(1, keepdims=True)
        turn += 1
        # Copying costs about an update, so settled texts leave when they are many.
        if moving.sum() <= 0.7 * len(live):
            moving = np.flatnonzero(moving)
            live, at, weights, counts = (a.take(moving, 0) for a in (live, at, weights, counts))
    return out


def _update(at: np.ndarray, weights: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    shares = np.exp(_log_shares(at))
    expected = np.matmul(weights, shares[:, :, None])[:, :, 0] + 1e-100
    return prior + shares * np.matmul((counts / expected)[:, None, :], weights)[:, 0]


def _side_by_side(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, word columns and counts of texts of like length, filled up with counts of 0."""
    words, counts = batch.column("words"), batch.column("counts")
    starts = words.offsets.to_numpy()
    words, counts = words.values.to_numpy().astype(np.intp), counts.values.to_numpy().astype(np.float64)
    length = np.diff(starts)
    order = np.argsort(-length, kind="stable")
    order = order[: np.count_nonzero(length)]
    while len(order):
        longest = length[order[0]]
        rows, order = np.split(order, [max(1, CELLS // longest)])
        place = np.arange(longest)
        real = place < length[rows, None]
        cells = np.where(real, starts[rows, None] + place, starts[rows, None])
        yield rows, words[cells], np.where(real, counts[cells], 0.0)


def learn_topics(texts: DataFrame, topics: int, word_columns: int, passes: int, seed: int) -> Topics:
    """Topics of ``texts``: distinct word columns (``words``) and their ``counts`` per row, read once in every pass."""
    model = Topics.unlearned(texts.sparkSession, topics, word_columns, seed)
    sums = [f"topic_{i}" for i in range(topics)]
    for step in range(1, passes + 1):
        sent = texts.sparkSession.sparkContext.broadcast((model.word_weights(), model.prior))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table, prior = sent.value
            # After the words: the sum of log shares and the number of texts.
            used = np.zeros((topics, word_columns + 2))
            for batch in batches:
                for _, words, counts in _side_by_side(batch):
                    weights = table.take(words, 0)
                    log_shares = _log_shares(_fit(weights, counts, prior))
                    shares = np.exp(log_shares)
                    per_share = counts / (np.matmul(weights, shares[:, :, None])[:, :, 0] + 1e-100)
                    for topic, share in enumerate(shares.T):
                        used[topic, :word_columns] += np.bincount(words.ravel(), (per_share * share[:, None]).ravel(), word_columns)
                    used[:, word_columns] += log_shares.sum(0)
                    used[:, word_columns + 1] += len(words)
            used[:, :word_columns] *= table.T
            word = np.flatnonzero(used.any(0))
            yield pa.RecordBatch.from_arrays([pa.array(word), *(pa.array(u[word]) for u in used)], names=["word", *sums])

        found = texts.select("words", "counts").mapInArrow(run, ", ".join(["word long", *(f"{s} double" for s in sums)]))
        total = found.groupBy("word").agg(*(F.sum(s).alias(s) for s in sums)).toPandas()
        sent.destroy()
        used = np.zeros((word_columns + 2, topics))
        used[total["word"]] = total[sums]
        if used[-1, 0]:
            model = model.learn(used[:word_columns], used[word_columns] / used[-1, 0], step)
    return model


def topic_mixtures(texts: DataFrame, model: Topics, id_col: str) -> DataFrame:
    """``id_col`` and ``topic_mixture`` of each row; a text without words belongs to all topics alike."""
    sent = texts.sparkSession.sparkContext.broadcast((model.word_weights(), model.prior))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, prior = sent.value
        for batch in batches:
            mixture = np.full((batch.num_rows, len(prior)), 1 / len(prior))
            for rows, words, counts in _side_by_side(batch):
                fitted = _fit(table.take(words, 0), counts, prior)
                mixture[rows] = fitted / fitted.sum(1, keepdims=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * len(prior), pa.int32()), pa.array(mixture.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), lists], names=[id_col, "topic_mixture"])

    kind = dict(texts.dtypes)[id_col]
    return texts.select(id_col, "words", "counts").mapInArrow(run, f"`{id_col}` {kind}, topic_mixture array<double>")
