"""Remove passages that an earlier document already has.

Suffix automata recognise every passage of the reference texts put into them,
and streaming a document through one gives the longest match that ends at each
word.  One automaton over a whole corpus would fit no machine, so the reference
is cut into shards by content: passages of two documents can only match if they
contain the same anchor, a short word sequence chosen by hash, and all passages
around an anchor meet in one shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.batches import add_columns
from reviewlens.llm.words import SPACED, chain, find_words, inside_texts, text_slices
from reviewlens.session import shared_dir

#: Words of an anchor.
ANCHOR = 5
#: Windows of one anchor from which on a shard holds single windows instead, so that no automaton grows large.
CROWDED = 50_000
#: Passages, or windows of one passage, that a task holds before it hands them on.
PASSAGES = 20_000


def _runs(texts: DataFrame, window: int) -> DataFrame:
    """Per document, the runs of windows that share an anchor: ``anchor, id, start, windows``.

    The anchor of a window is its word sequence of ``ANCHOR`` words with the
    least hash, so equal windows have equal anchors wherever they stand.
    """
    anchor = min(ANCHOR, window)

    def run(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for at, part in text_slices(batch.column("text")):
                words = find_words(part, SPACED)
                hashes = words.hashes()
                valid = inside_texts(words.first, window)
                least = chain(hashes, anchor)
                width, left = 1, window - anchor + 1
                while width < left:  # the minimum over 2, 4, 8 ... neighbours
                    step = min(width, left - width)
                    least = np.minimum(least[:-step], least[step:])
                    width += step
                place = np.flatnonzero(valid)
                key, text = least[place], np.searchsorted(words.first, place, side="right") - 1
                new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][: len(key)])
                text = text[new]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key[new].view(np.int64)),
                        pa.array(ids[at + text]),
                        pa.array((place[new] - words.first[text]).astype(np.int32)),
                        pa.array(np.diff(np.r_[new, len(key)]).astype(np.int32)),
                    ],
                    names=["anchor", "id", "start", "windows"],
                )

    return texts.mapInArrow(run, "anchor long, id long, start int, windows int")


def _passages(texts: DataFrame, runs: DataFrame, whole: DataFrame, window: int) -> DataFrame:
    """The words of each run, to be matched in the shard of its anchor; none for the ``whole`` copies."""
    places = runs.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("runs"))
    # An outer join, because an anti join would be moved ahead and shuffle all runs once more.
    places = places.join(whole, "id", "left").where(F.col("copy").isNull()).drop("copy")

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "id", "start", "words"])

    def run(batches):
        out: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                doc, text, runs = (batch.column(c)[i].as_py() for c in ("id", "text", "runs"))
                words = text.encode().split()
                for r in runs:
                    start, end = r["start"], r["start"] + r["windows"]
                    if not r["crowded"]:
                        out.append((r["anchor"], doc, start, b" ".join(words[start : end + window - 1])))
                    for at in range(start, end, PASSAGES) if r["crowded"] else ():
                        singles = [b" ".join(words[i : i + window]) for i in range(at, min(end, at + PASSAGES))]
                        names = find_words(pa.array([s.decode() for s in singles], pa.large_string()), SPACED)
                        keys = chain(names.hashes(), window)[::window].view(np.int64).tolist()
                        out += [(k, doc, at + i, s) for i, (k, s) in enumerate(zip(keys, singles))]
                        if len(out) > PASSAGES:
                            yield pack(out)
                            out = []
                if len(out) > PASSAGES:
                    yield pack(out)
                    out = []
        yield pack(out)

    joined = texts.join(places, "id").select("id", "text", "runs")
    return joined.mapInArrow(run, "shard long, id long, start int, words binary")


class SuffixAutomaton:
    """Recognises every passage of the word sequences added to it."""

    def __init__(self) -> None:
        self.after: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, after: dict[bytes, int], link: int, length: int) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _target(self, state: int, word: bytes) -> int:
        """Where ``word`` leads from ``state``, split off if longer sequences lead there too."""
        to = self.after[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(dict(self.after[to]), self.link[to], self.length[state] + 1)
        self.link[to] = copy
        while state >= 0 and self.after[state].get(word) == to:
            self.after[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.after[last]:
                last = self._target(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            state = last
            while state >= 0 and word not in self.after[state]:
                self.after[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._target(state, word)
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """Length of the longest known sequence that ends at each word."""
        state = size = 0
        for word in words:
            while state and word not in self.after[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.after[state]:
                state, size = self.after[state][word], size + 1
            yield size


def known_spans(passages: Iterator[tuple[int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """(id, first word, end) of the stretches of ``window`` words or more that a smaller id has too.

    Passages come as (shard, id, start, words), ordered by shard, then id.
    """
    shard = automaton = None
    known: set[bytes] = set()
    waiting: dict[bytes, list[bytes]] = {}
    owner = None
    for key, doc, start, text in passages:
        if key != shard:
            shard, automaton, owner = key, SuffixAutomaton(), doc
            known.clear()
            waiting.clear()
        if doc != owner:  # only now do the passages of the document before count as earlier ones
            for words in waiting.values():
                automaton.add(words)
            known.update(waiting)
            waiting.clear()
            owner = doc
        words = text.split(b" ")
        if text in known:
            yield doc, start, start + len(words)
            continue
        waiting[text] = words
        if known:
            begin = end = -1
            for at, size in enumerate(automaton.matches(words), 1):
                if size >= window:
                    if begin >= 0 and at - size > end:
                        yield doc, start + begin, start + end
                        begin = -1
                    begin, end = (at - size if begin < 0 else min(begin, at - size)), at
            if begin >= 0:
                yield doc, start + begin, start + end


def remove_known_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """Drop from each text the words of passages that a document with a smaller id has too.

    A passage is ``window`` or more consecutive words between white space,
    compared as they are in the input.  Returns one row per input row:
    ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by single spaces.

    A null or empty text has no words.  Ids must be whole numbers; a row with a
    null id keeps all its words and takes none from others.  Rows that share an
    id do not count as earlier than each other, but what is found in one text
    of an id is removed at the same place in its others, so ids should be unique.
    Other columns are not returned.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    named = texts.where(F.col("id").isNotNull())
    # Two hashes, as one alone would now and then be equal by chance among very many texts.
    content = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    hashed = named.select("id", content.alias("content"))
    # Whole copies need no automaton: their first document has every passage.
    firsts = hashed.groupBy("content").agg(F.min("id").alias("first")).checkpoint()
    whole = hashed.join(firsts, "content").where("id > first").select("id", F.lit(True).alias("copy")).distinct().checkpoint()
    runs = _runs(named, window)
    shared = runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.sum("windows").alias("windows"))
    shared = shared.where("low < high").select("anchor", (F.col("windows") > CROWDED).alias("crowded")).checkpoint()
    passages = _passages(named, runs.join(shared, "anchor"), whole, window)

    def match(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out: list[tuple[int, int, int]] = []
        for doc, begin, end in known_spans(rows, window):
            if out and out[-1][0] == doc and out[-1][1] <= begin <= out[-1][2]:
                out[-1] = doc, out[-1][1], max(end, out[-1][2])
                continue
            out.append((doc, begin, end))
            if len(out) == 10_000:
                yield _span_batch(out)
                out = []
        yield _span_batch(out)

    spans = passages.repartition("shard").sortWithinPartitions("shard", "id", "start").mapInArrow(match, "id long, begin int, end int")
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))
    # The same rows with the same key as for the passages, so Spark shuffles the texts once for both.
    found = named.join(spans.join(whole, "id", "full_outer"), "id", "left").select("id", "text", "spans", "copy")
    nameless = texts.where(F.col("id").isNull()).select("id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"), F.lit(None).cast("boolean").alias("copy"))
    found = found.unionByName(nameless)
    return _without_spans(found, window).select(F.col("id").alias(id_col), "n_words", "n_removed", "kept")


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*spans)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["id", "begin", "end"])


def _without_spans(found: DataFrame, window: int) -> DataFrame:
    """Apply ``spans`` (or ``copy``, which stands for the whole text) to ``text``."""
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def prepare():
        def work(batch: pa.RecordBatch) -> list:
            total, removed, kept = [], [], []
            for text, spans, copy in zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "copy"))):
                words = text.encode().split()
                left, at = [], 0
                if copy and len(words) >= window:
                    at = len(words)
                for span in () if at else spans or ():
                    if span["begin"] > at:
                        left += words[at : span["begin"]]
                    at = max(at, span["end"])
                left += words[at:]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            return [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]

        return work

    return add_columns(found, "text", added, prepare)
