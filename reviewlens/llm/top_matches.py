"""Exact best matches of query vectors by integer inner product.

Every batch of vectors becomes a k-d tree whose nodes know the tight box around
their vectors.  Each query opens the nodes with the highest possible score
first and stops at the first that cannot beat its k-th best match so far, which
it carries from tree to tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_k_per_group

#: Queries searched for in one pass over the vectors; more take more passes.
PASS_QUERIES = 4096
#: Vectors whose best matches give every search its first lower bound.
BOUND_ROWS = 4096
LEAF = 128


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id`` and ``vector`` with components ``floor(scale * x)``, without unusable vectors."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & x.isNotNull() & (F.size(x) > 0)
    usable &= F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return df.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")
    )


class Tree:
    """Vectors split at medians of their widest side, with a box per node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.rows: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        todo = [(0, len(ids), -1)]
        while todo:
            a, b, parent = todo.pop()
            part = vectors[order[a:b]]
            node = len(self.rows)
            self.rows.append((a, b))
            self.children.append(None)
            low.append(part.min(0))
            high.append(part.max(0))
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if b - a > LEAF:
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(part[:, np.argmax(high[-1] - low[-1])], middle)]
                todo += [(a, a + middle, node), (a + middle, b, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any vector in each node's box can have with each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


class Best:
    """The best matches of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, queries, k
        self.score = np.full((len(ids), k), -np.inf)
        self.match = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.floor = np.full(len(ids), -np.inf)  # scores below cannot be among the best

    def search(self, tree: Tree) -> None:
        bounds = tree.bounds(self.queries)
        open_nodes = np.full(bounds.shape, -np.inf)
        open_nodes[:, 0] = bounds[:, 0]
        active = np.arange(len(self.query_ids))
        while len(active):
            node = open_nodes[active].argmax(1)
            limit = np.maximum(self.score[active, -1], self.floor[active])
            going = (open_nodes[active, node] >= limit) & (open_nodes[active, node] > -np.inf)
            active, node = active[going], node[going]
            open_nodes[active, node] = -np.inf
            order = np.argsort(node, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(node[order])) + 1) if len(order) else ():
                here, who = int(node[rows[0]]), active[rows]
                if tree.children[here]:
                    for child in tree.children[here]:
                        open_nodes[who, child] = bounds[who, child]
                else:
                    self._add(who, tree, *tree.rows[here])

    def _add(self, who: np.ndarray, tree: Tree, a: int, b: int) -> None:
        score = self.queries[who] @ tree.vectors[a:b].T
        score[(tree.ids[a:b] == self.query_ids[who, None]) | (score < self.floor[who, None])] = -np.inf
        score = np.concatenate([self.score[who], score], 1)
        match = np.concatenate([self.match[who], np.broadcast_to(tree.ids[a:b], (len(who), b - a))], 1)
        order = np.lexsort((match, -score))[:, : self.k]
        self.score[who], self.match[who] = np.take_along_axis(score, order, 1), np.take_along_axis(match, order, 1)


def _by_dimension(ids: np.ndarray, vectors: list) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    size = np.array([len(v) for v in vectors])
    for d in np.unique(size).tolist():
        rows = np.flatnonzero(size == d)
        yield d, ids[rows], np.stack([vectors[i] for i in rows])


def _passes(queries: DataFrame, limit: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    rows: list = []
    for row in queries.toLocalIterator():
        rows.append(row)
        if len(rows) == limit:
            yield {d: (i, v) for d, i, v in _by_dimension(np.array([r.id for r in rows]), [np.array(r.vector) for r in rows])}
            rows = []
    if rows:
        yield {d: (i, v) for d, i, v in _by_dimension(np.array([r.id for r in rows]), [np.array(r.vector) for r in rows])}


def top_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 1024,
    pass_queries: int = PASS_QUERIES,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, id_col, score``.

    Components are scaled and rounded down to whole numbers first; scores are
    exact up to 2^53.  Equal scores go to the smaller id.  A query does not
    match rows with its own id, and only vectors of its own length.  Vectors
    that are null, empty or hold a null or infinite component take no part, nor
    do rows with a null id.  Every copy of a repeated row counts.  ``vectors``
    must hold the same rows whenever it is computed.
    """
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    some = next(_passes(rows.limit(BOUND_ROWS), BOUND_ROWS), {})
    trees = {d: Tree(ids, x) for d, (ids, x) in some.items()}
    found = [_matches(rows, part, k, trees) for part in _passes(whole_vectors(queries, id_col, vector_col, scale), pass_queries)]
    out = found[0] if found else vectors.sparkSession.createDataFrame([], "query_id long, match long, score long")
    for more in found[1:]:
        out = out.unionByName(more)
    ranked = top_k_per_group(out, ["query_id"], [F.desc("score"), F.asc("match")], k, salt_col="match")
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("match").alias(id_col), "score")


def _matches(rows: DataFrame, queries: dict, k: int, some: dict[int, Tree]) -> DataFrame:
    """Each task's best matches for one pass of queries."""
    floors = {}
    for d, (ids, x) in queries.items():
        # The k-th best match among some of the vectors bounds the final one from below.
        best = Best(ids, x, k)
        if d in some:
            best.search(some[d])
        floors[d] = best.score[:, -1]
    sent = rows.sparkSession.sparkContext.broadcast((queries, floors))

    def run(batches):
        queries, floors = sent.value
        best = {d: Best(ids, x, k) for d, (ids, x) in queries.items()}
        for d, floor in floors.items():
            best[d].floor = floor
        for batch in batches:
            for d, ids, x in _by_dimension(batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)):
                if d in best:
                    best[d].search(Tree(ids, x))
        for b in best.values():
            at, place = np.nonzero(b.score > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.query_ids[at]), pa.array(b.match[at, place]), pa.array(b.score[at, place].astype(np.int64))], names=["query_id", "match", "score"]
            )

    return rows.mapInArrow(run, "query_id long, match long, score long")
