"""Compare the words of a corpus's sources: how far each is from the others, and what marks it.

Terms are counted per language and source.  Every count becomes a share of all
counts, in whole billionths and with one added to each, so that no term has the
share zero and all results are exact.  The distance of a share p from a share q
is the whole part of (p - q)^2 / q.

The terms that mark a source have a high count there and a low one in the whole
language.  A term can be left out early if enough others are at least as good in
both respects and come first in order: each task keeps only such a skyband of
its terms, the skybands are merged, and what remains is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import heapify, heappushpop

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored

#: Documents of a language that must hold a term for it to count.
MIN_DOCS = 3
#: A share of one in these units.
UNIT = 1_000_000_000

#: Distinct terms that a task counts before it hands them on.
COUNTED_TERMS = 1_000_000
#: Terms times sources that one task compares.
CELLS = 2_000_000
#: Rows that a task gathers before it reduces them to their skyband.
GATHERED_ROWS = 500_000

#: Byte to itself, ``A-Z`` lowered, all else in ASCII but letters to a space.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = MIN_DOCS) -> DataFrame:
    """Counts of every term that at least ``min_docs`` documents of its language hold.

    Terms are runs of letters and of all characters outside ASCII; only ``A-Z``
    are lowered.  A null text, language or source is an empty one.  Returns one
    row per language, source and term found there: ``lang``, ``source``,
    ``term``, ``n``, ``lang_n`` (the count in all sources of the language) and
    ``first``, which is true at one source of each term.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def emit() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, holders) in found.items():
                terms = pa.array(list(counts), pa.binary()).cast(pa.string())
                numbers = [pa.array(list(counts.values()), pa.int64()), pa.array([holders[t] for t in counts], pa.int64())]
                group = [pa.array([name] * len(terms), pa.string()) for name in (lang, source)]
                yield pa.RecordBatch.from_arrays([*group, terms, *numbers], names=["lang", "source", "term", "n", "docs"])
            found.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in range(3))):
                counts, holders = found[lang, source]
                before = len(counts)
                terms = text.encode().translate(_LETTERS).split()
                counts.update(terms)
                holders.update(set(terms))
                size += len(counts) - before
                if size > COUNTED_TERMS:
                    yield from emit()
                    size = 0
        yield from emit()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)]
    counted = docs.select(*(c.alias(f"c{i}") for i, c in enumerate(columns))).mapInArrow(run, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both the sum per source and the one per language.
    counted = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    first = F.col("source") == F.min("source").over(term)
    counted = counted.select("*", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"), first.alias("first"))
    return counted.where(F.col("lang_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n", "first")


def source_totals(docs: DataFrame, counted: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Every language and source that occurs, with the terms counted there (``total``).

    ``lang_total`` is the count of the whole language, ``terms`` the number of
    its different terms.
    """
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))]
    sums = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    found = docs.select(*names).distinct().join(sums, ["lang", "source"], "left").na.fill(0, ["total", "terms"])
    lang = Window.partitionBy("lang")
    return found.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("terms").over(lang).alias("terms"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The share of a count in whole units, at least 1."""
    exact = (n + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", exact, (total + terms).cast("decimal(20,0)")) + 1


def _shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """The same for arrays; the division goes three digits at a time, so that no product overflows."""
    share, rest = np.zeros(np.broadcast_shapes(n.shape, total.shape), np.int64), n + 1
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total + terms)
        share = share * 1000 + digit
    return share + 1


def source_distances(counted: DataFrame, totals: DataFrame) -> DataFrame:
    """Distance of every source from every other one of its language, summed over all terms.

    Returns ``lang``, ``source``, ``other`` and ``distance``.  The result has a
    row for each pair of sources; the terms of a language are dealt to tasks, of
    which each sends one partial sum per pair.
    """
    slices = (1 + F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang")) / CELLS).cast("int")
    groups = totals.select("lang", "source", "total", "terms", slices.alias("of")).withColumn("slice", F.explode(F.sequence(F.lit(1), "of")))
    sizes = groups.groupBy("lang").agg(F.max("slice").alias("slices"))
    terms = counted.join(sizes, "lang").select("lang", "source", "term", "n", (1 + F.pmod(F.hash("term"), F.col("slices"))).alias("slice"))

    def run(terms: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups["source"].combine_chunks()
        which = terms["term"].combine_chunks().dictionary_encode()
        counts = np.zeros((len(which.dictionary), len(names)), np.int64)
        counts[which.indices.to_numpy(), pc.index_in(terms["source"].combine_chunks(), names).to_numpy()] = terms["n"].to_numpy()
        share = _shares(counts, groups["total"].to_numpy()[None], groups["terms"][0].as_py())
        sums = np.array([((share[:, [i]] - share) ** 2 // share).sum(0) for i in range(len(names))]).ravel()
        one, other = np.divmod(np.arange(len(names) ** 2), len(names))
        lang = pa.array([groups["lang"][0].as_py()] * len(sums), pa.string())
        return pa.table({"lang": lang, "source": names.take(pa.array(one)), "other": names.take(pa.array(other)), "distance": sums}).filter(pa.array(one != other))

    parts = terms.groupBy("lang", "slice").cogroup(groups.groupBy("lang", "slice")).applyInArrow(run, "lang string, source string, other string, distance long")
    return parts.groupBy("lang", "source", "other").agg(F.sum("distance").alias("distance"))


def skyband(n: np.ndarray, lang_n: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of all rows that fewer than ``k`` others dominate.

    A row dominates another if its ``n`` is at least as high, its ``lang_n`` at
    least as low, and it comes first in ``order``.  Rows are compared with those
    of higher ``n`` in growing parts; a few that only rows of their own part
    dominate remain too.
    """
    rows = np.lexsort((order, lang_n, -n))
    # Of rows with equal counts, only the first k can remain.
    new = np.r_[True, (np.diff(n[rows]) != 0) | (np.diff(lang_n[rows]) != 0)] if len(rows) else np.zeros(0, bool)
    place = np.arange(len(rows))
    rows = rows[place - np.maximum.accumulate(np.where(new, place, 0)) < k]
    kept, size = rows[:k], k
    while size < len(rows):
        part = rows[size : 2 * size]
        by_lang = kept[np.argsort(lang_n[kept])]
        # The k-th in order among the kept rows up to each lang_n: whatever comes after it has k that dominate it.
        first = (-order[by_lang]).tolist()
        heap = first[:k]
        heapify(heap)
        bound = [np.iinfo(np.int64).max] * (k - 1) + [-heap[0]]
        for value in first[k:]:
            heappushpop(heap, value)
            bound.append(-heap[0])
        upto = np.searchsorted(lang_n[by_lang], lang_n[part], side="right")
        kept = np.r_[kept, part[order[part] < np.array([np.iinfo(np.int64).max, *bound])[upto]]]
        size *= 2
    return kept


def _skybands(rows: pa.Table, k: int) -> pa.Table:
    """The skyband of every language and source in the rows."""
    rows = rows.combine_chunks()
    order = np.empty(len(rows), np.int64)
    order[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
    n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    lang, source = (rows[c].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64) for c in ("lang", "source"))
    group = lang * (source.max(initial=0) + 1) + source
    by_group = np.argsort(group, kind="stable")
    parts = np.split(by_group, np.flatnonzero(np.diff(group[by_group])) + 1)
    return rows.take(pa.array(np.concatenate([p[skyband(n[p], lang_n[p], order[p], k)] for p in parts])))


def marking_terms(counted: DataFrame, totals: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` terms of every source that are farthest above their share in the language.

    Returns ``lang``, ``source``, ``term``, ``distance`` and ``rank`` from 1;
    ties go to the term whose UTF-8 bytes come first.  A source with fewer terms
    above their share has fewer rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            gathered.append(batch)
            size += batch.num_rows
            if size > GATHERED_ROWS:
                reduced = _skybands(pa.Table.from_batches(gathered), k)
                gathered, size = reduced.to_batches(), reduced.num_rows
                if size > GATHERED_ROWS // 2:
                    yield from gathered
                    gathered, size = [], 0
        if size:
            yield from _skybands(pa.Table.from_batches(gathered), k).to_batches()

    bands = counted.select("lang", "source", "term", "n", "lang_n")
    schema = bands.schema
    bands = bands.mapInArrow(run, schema).repartition("lang", "source").mapInArrow(run, schema)
    share = _share(F.col("n"), F.col("total"), F.col("terms"))
    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    found = bands.join(totals, ["lang", "source"]).withColumns({"p": share, "q": usual}).where("p > q")
    found = found.withColumn("distance", F.expr("(p - q) * (p - q) div q"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("distance"), "term")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("lang", "source", "term", "distance", "rank")


def divergence_report(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = MIN_DOCS, k: int = 200) -> DataFrame:
    """Both comparisons in one table: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` ranks the other sources of the language by their distance,
    the farthest first; part ``term`` has the terms that mark the source.
    Without documents there are no rows.
    """
    counted = stored(count_terms(docs, text_col, lang_col, source_col, min_docs), "terms")
    totals = stored(source_totals(docs, counted, lang_col, source_col), "sources")
    farthest = Window.partitionBy("lang", "source").orderBy(F.desc("distance"), "other")
    pairs = source_distances(counted, totals).withColumn("rank", F.row_number().over(farthest))
    terms = marking_terms(counted, totals, k)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.col("distance").alias("value"), "rank").unionByName(
        terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.col("distance").alias("value"), "rank")
    )
