"""Find documents whose word n-gram sets are nearly equal, and group them.

Two sets that are alike enough differ in few n-grams.  A document that has more
n-grams of its own, in no other document, than that resembles none; nearly all
documents are set aside so.  The n-grams of the others are put in one order, the
rarest first, and of two similar sets the beginnings must have an n-gram in
common.  Documents that are linked so are joined in a prefix tree: sets with the
same beginning share the work of counting overlaps, and a subtree is left as
soon as the n-grams still to come cannot make any pair similar enough.

Documents with the same set form a class and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.batches import lists
from reviewlens.llm.tables import stored
from reviewlens.llm.words import SPACED_LOWER, chain, find_words, mix, text_slices
from reviewlens.operators.graph_algorithms import connected_components
from reviewlens.session import shared_dir

#: N-grams that one prefix tree holds.  Larger clusters are cut into blocks,
#: and every two blocks are joined in a tree of their own.
TREE_GRAMS = 1_000_000

#: Size of the table that tells most documents without a possible partner from the others.
FILTER_BITS = 1 << 24

_SALT = np.uint64(0xA0761D6478BD642F)


def gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text of a slice.

    A text of fewer words has one n-gram, its whole word sequence; a text
    without words has none.
    """
    words = find_words(texts, SPACED_LOWER)
    hashes, first = words.hashes(), words.first.tolist()
    grams = chain(hashes, size)
    for a, b in zip(first, first[1:]):
        if b - a >= size:
            found = np.sort(grams[a : b - size + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        else:
            yield mix(chain(hashes[a:b], b - a) ^ mix(np.array([b - a], np.uint64))) if b > a else grams[:0]


def _names(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The size of every set and two hashes that name it."""
    count = np.array([len(s) for s in sets])
    full, flat = np.flatnonzero(count), np.concatenate(sets)
    sums = [np.zeros(len(sets), np.uint64) for _ in range(2)]
    if len(full):
        begins = (np.cumsum(count) - count)[full]
        sums[0][full] = np.add.reduceat(mix(flat ^ _SALT), begins)
        sums[1][full] = np.add.reduceat(mix(flat + _SALT), begins)
    return [count, *(s.view(np.int64) for s in sums)]


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of n-grams and two hashes that name its set."""

    def run(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                names = _names(list(gram_sets(texts, size)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *map(pa.array, names)], names=["id", "n", "set_a", "set_b"])

    return docs.mapInArrow(run, "id long, n long, set_a long, set_b long")


def _unlike_all(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_a`` of sets that resemble no other, as too many n-grams are theirs alone.

    A share of all n-grams, chosen by hash, is enough to show that for most sets.
    """
    share = min(1.0, 0.05 + 2 * (1 - percent / 100))
    last = np.uint64(int(share * (2**64 - 1)))

    def run(batches):
        for batch in batches:
            for _, texts in text_slices(batch.column(1)):
                sets = list(gram_sets(texts, size))
                some = [s[: np.searchsorted(s, last, side="right")] for s in sets]
                owner = np.repeat(_names(sets)[1], [len(s) for s in some])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(some).view(np.int64)), pa.array(owner)], names=["gram", "set_a"])

    held = docs.mapInArrow(run, "gram long, set_a long").groupBy("gram").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("other"))
    own = held.where("set_a = other").groupBy("set_a").agg(F.count(F.lit(1)).alias("own"))
    sets = classes.groupBy("set_a").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("sets"))
    return own.join(sets, "set_a").where((F.col("sets") == 1) & (F.col("own") > _differing(F.col("n"), percent))).select("set_a")


def _differing(n: Column, percent: int) -> Column:
    """How many n-grams of a set of ``n`` a similar one can lack."""
    return F.floor(n * (100 - percent) / 100)


def _slot() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))


def _slots(ids: DataFrame) -> np.ndarray:
    """A table of fixed size that has the slot of every id set, and those of few others."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    found = ids.select(_slot().alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table


def _gram_lists(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The documents with these ids, and few others, with their n-gram sets as arrays."""
    table = _slots(ids)

    def run(batches):
        for batch in batches:
            slot = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((table[slot >> 6] >> (slot & 63) & 1).astype(bool)))
            for at, texts in text_slices(batch.column(1)):
                sets = list(gram_sets(texts, size))
                names = _names(sets)
                grams = lists(pa.array(np.concatenate(sets).view(np.int64)), names[0])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *map(pa.array, names), grams], names=["id", "n", "set_a", "set_b", "grams"])

    docs = docs.where("id IS NOT NULL").withColumn("slot", _slot())
    return docs.mapInArrow(run, "id long, n long, set_a long, set_b long, grams array<long>")


def _linked_by_rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) for every set and the least id among those whose beginnings have an n-gram in common with its own.

    The beginning of a set is one n-gram longer than what a similar set can
    lack.  N-grams of one set only come first; what is left of the beginning is
    filled with shared ones, the rarest first.
    """
    held = sets.select("key", F.explode("grams").alias("gram"))
    shared = held.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    one = Window.partitionBy("key")
    places = held.join(shared, "gram").select("key", "gram", F.row_number().over(one.orderBy("holders", "gram")).alias("place"), F.count(F.lit(1)).over(one).alias("shared"))
    begin = places.join(sets.select("key", "id", "n"), "key").where(F.col("n") - F.col("shared") + F.col("place") <= _differing(F.col("n"), percent) + 1)
    begin = stored(begin.select("id", "gram"), "beginnings")
    hubs = begin.groupBy("gram").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub < top").select("gram", "hub")
    return begin.join(hubs, "gram").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set: sets linked by ``percent`` of their union in common, directly or not."""
    group = np.arange(len(sets))
    size = np.array([len(s) for s in sets])
    values, which, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.lexsort((values, -shared))] = np.arange(len(values))  # the most shared come first
    kept = shared[which] > 1  # others take part in no overlap
    owner, gram = np.repeat(group, size)[kept], rank[which][kept]
    order = np.lexsort((gram, owner))
    path, first = gram[order], np.searchsorted(owner[order], np.arange(len(sets) + 1))
    length = np.diff(first)
    order = np.argsort(gram, kind="stable")
    holders, held = owner[order], np.searchsorted(gram[order], np.arange(len(values) + 1))
    # Sorted paths are the leaves of the tree; neighbours share their common beginning.
    names = [path[a:b].astype(">u4").tobytes() for a, b in zip(first, first[1:])]
    leaves = np.array(sorted(range(len(sets)), key=names.__getitem__))
    common = np.zeros(len(sets) + 1, np.int64)
    for i, (a, b) in enumerate(zip(leaves, leaves[1:]), 1):
        n = min(length[a], length[b])
        differ = path[first[a] : first[a] + n] != path[first[b] : first[b] + n]
        common[i] = int(np.argmax(differ)) if differ.any() else n
    need = percent * size
    todo = [(0, len(sets), 0, np.zeros(len(sets), np.int64))]
    while todo:
        low, high, depth, overlap = todo.pop()
        leaf, inside = leaves[low], leaves[low:high]
        to = int(common[low + 1 : high].min()) if high - low > 1 else int(length[leaf])
        if to > depth:
            grams = path[first[leaf] + depth : first[leaf] + to]
            count = held[grams + 1] - held[grams]
            at = np.repeat(held[grams] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            overlap = overlap + np.bincount(holders[at], minlength=len(sets))
        most = overlap + np.minimum(length - overlap, int(length[inside].max()) - to)
        possible = np.flatnonzero((100 + percent) * most >= need + percent * int(size[inside].min()))
        if (group[possible] == group[leaf]).all() and (group[inside] == group[leaf]).all():
            continue  # nothing here that is not linked already
        if high - low == 1:
            linked = possible[(100 + percent) * overlap[possible] >= need[possible] + need[leaf]]
            joined = np.unique(group[linked])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(common[low + 1 : high] == to)).tolist(), high]
        todo += [(a, b, to, overlap) for a, b in zip(cuts, cuts[1:])]
    return group


def _links(shards: DataFrame, percent: int) -> DataFrame:
    """(a, b) for each document of a shard and the least id it is grouped with there."""

    def run(table: pa.Table) -> pa.Table:
        cluster, ids = table["cluster"].to_numpy(), table["id"].to_numpy()
        grams = table["grams"].combine_chunks()
        sets = np.split(grams.flatten().to_numpy(), np.cumsum(grams.value_lengths().to_numpy())[:-1])
        out: list[tuple[int, int]] = []
        order = np.argsort(cluster, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            group = similar_groups([sets[i] for i in rows], percent)
            least = np.full(len(rows), np.iinfo(np.int64).max)
            np.minimum.at(least, group, ids[rows])
            out += [(a, b) for a, b in zip(ids[rows].tolist(), least[group].tolist()) if a != b]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return shards.groupBy("shard", "pair").applyInArrow(run, "a long, b long")


def _components(pairs: DataFrame) -> DataFrame:
    """(id, component) of every id in the pairs ``a``, ``b``."""
    found = connected_components(pairs.select(F.col("a").alias("src_user_id"), F.col("b").alias("dst_user_id")))
    return found.select(F.col("user_id").alias("id"), "component")


def group_similar(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    tree_grams: int = TREE_GRAMS,
) -> DataFrame:
    """Number of n-grams and group of every document.

    Words are separated by white space and compared in lower case (``A-Z``
    only).  Two documents are linked when the n-grams they share are at least
    ``percent`` of all n-grams of either.  Returns one row per input row:
    ``id_col``, ``n_grams`` and ``component``, the least id that links lead to.

    Null texts and texts without words have no n-grams and are linked with
    nothing; a row with a null id has a null component.  Ids must be whole
    numbers; rows that share one are one document, linked by any of its texts.
    Other columns are not returned.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(_describe(texts, words), "sets")
    full = rows.where((F.col("n") > 0) & F.col("id").isNotNull())
    # Written out so that the last join, whose other side may hold one set very often, can be split.
    classes = stored(full.groupBy("set_a", "set_b").agg(F.min("id").alias("id"), F.max("n").alias("n")), "classes")
    rest = stored(classes.join(_unlike_all(texts, classes, words, percent), "set_a", "left_anti"), "classes")
    sets = _gram_lists(texts, rest, words).join(rest.select("id", "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi").dropDuplicates(["id", "set_a", "set_b"])
    sets = stored(sets.select("id", "n", "grams", F.monotonically_increasing_id().alias("key")), "sets")
    near = stored(_linked_by_rare_grams(sets, percent), "links")
    clusters = _components(near).withColumnRenamed("component", "cluster").join(sets.groupBy("id").agg(F.sum("n").alias("n")), "id")
    links = _links(_shards(sets, stored(clusters, "clusters"), tree_grams), percent)
    groups = _components(links.checkpoint())
    named = classes.select("set_a", "set_b", "id").join(groups, "id", "left").select("set_a", "set_b", F.coalesce("component", "id").alias("component"))
    named = named.checkpoint()
    return (
        rows.select("id", "n", F.when(F.col("n") > 0, F.col("set_a")).alias("set_a"), "set_b")
        .join(named, ["set_a", "set_b"], "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_grams"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
    )


def _shards(sets: DataFrame, clusters: DataFrame, tree_grams: int) -> DataFrame:
    """The n-gram sets of all clustered documents, in shards that one task can hold.

    Small clusters share a shard.  A cluster beyond ``tree_grams`` is cut into
    blocks at random, and each pair of blocks becomes a shard.
    """
    total = clusters.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / tree_grams).cast("int").alias("blocks")).checkpoint()
    placed = clusters.join(sizes, "cluster").select(
        "id",
        "cluster",
        "blocks",
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(1 + total // tree_grams))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
    )

    sets = sets.select("id", "grams").join(placed, "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = sets.select("*", other)
    # With two blocks or more, a block meets itself in the trees it shares with others.
    pairs = pairs.where((F.col("blocks") == 1) | (F.col("other") != F.col("block")))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return pairs.select("id", "cluster", "grams", "shard", (low * F.col("blocks") + high).alias("pair"))
