"""Topics of texts: mixtures settle quickly and where plain updates do, and agree with Spark's own LDA."""

from __future__ import annotations

import base64

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import types as T

from reviewlens.operators import topics
from reviewlens.operators.models import review_text_topics
from reviewlens.sources.tables import REVIEW_SCHEMA

from tests.helpers import rows_of


def _made_up_counts(texts: int, words: int, columns: int) -> list[dict[int, int]]:
    random = np.random.default_rng(1)
    found = [np.unique(random.integers(0, columns, words), return_counts=True) for _ in range(texts)]
    return [dict(zip(w.tolist(), n.tolist())) for w, n in found]


def test_mixtures_settle_after_few_updates(spark, monkeypatch):
    # Topics that nothing was learned for are almost alike; plain updates then take hundreds of repeats.
    model = topics.Topics.unlearned(spark, 10, 2000, seed=3)
    words = np.random.default_rng(4).integers(0, 2000, (50, 120))
    weights, counts = model.word_weights()[words], np.ones(words.shape)
    plain, done = topics._update, []
    monkeypatch.setattr(topics, "_update", lambda at, *rest: done.append(len(at)) or plain(at, *rest))
    fitted = topics._fit(weights, counts, model.prior)
    assert sum(done) <= 50 * len(words)
    assert np.allclose(fitted.sum(1), 120 + model.prior.sum())
    assert np.abs(plain(fitted, weights, counts, model.prior) - fitted).mean(1).max() < 2 * topics.SETTLED


def test_agrees_with_the_lda_of_spark(spark):
    counts = _made_up_counts(60, 80, 500)
    rows = [(i, list(c), list(c.values()), SparseVector(500, c)) for i, c in enumerate(counts)]
    schema = T.StructType.fromDDL("id long, words array<int>, counts array<int>").add("features", VectorUDT())
    texts = spark.createDataFrame(rows, schema)
    model = topics.learn_topics(texts, 4, 500, passes=10, seed=7)
    ours = np.sort([m for _, m in rows_of(topics.topic_mixtures(texts, model, "id"))])
    lda = LDA(k=4, maxIter=10, seed=7, optimizer="online", subsamplingRate=1.0).fit(texts)
    theirs = np.sort([r[0].toArray() for r in lda.transform(texts).select("topicDistribution").collect()])
    assert np.allclose(ours.mean(0), theirs.mean(0), atol=0.05)
    assert np.isclose(model.prior.mean(), lda.estimatedDocConcentration().toArray().mean(), rtol=0.05)
    # Spark's LDA draws texts anew for each pass; here every pass counts every word of every text once.
    total = topics.Topics.unlearned(spark, 4, 500, seed=7).usage.sum()
    for step in range(1, 11):
        weight = (1024 + step) ** -0.51
        total += weight * (60 * 80 + 500 - total)
    assert np.isclose(model.usage.sum(), total, rtol=1e-9)


def test_texts_without_words_and_unreadable_bodies(spark):
    bodies = [("r1", "lovely food"), ("r1", "lovely food"), ("r2", ""), ("r3", "the"), ("r4", None)]
    rows = [(i, "u", "b", None if t is None else base64.b64encode(t.encode()).decode(), "0") for i, t in bodies]
    got = sorted(rows_of(review_text_topics(spark.createDataFrame(rows, REVIEW_SCHEMA), topics=4)), key=lambda r: r[0])
    assert [r[0] for r in got] == ["r1", "r1", "r2", "r3", "r4"] and got[0] == got[1]
    assert got[2][1:] == got[3][1:] == ([0.25] * 4, 0) and got[4][1:] == (None, None)
    for none in ([], rows[2:3]):
        assert review_text_topics(spark.createDataFrame(none, REVIEW_SCHEMA)).count() == len(none)
