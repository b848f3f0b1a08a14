"""Friend suggestions: the non-friends with whom a user shares most friends.

For a user u and a non-adjacent user v, ``common`` is the number of shared
neighbours in the undirected simple graph.  Each user keeps the five best
candidates by (common descending, id ascending).

Counting common neighbours pairs up the neighbours of every middle user,
which for a hub means all pairs among its neighbours.  The job avoids that
while staying exact:

* the few highest-degree users (at most ``hubs``, each above sqrt(2m)
  neighbours) are hubs; every other middle user has a bounded neighbourhood,
  and pairs through them are counted one by one;
* each user gets a bitmask of its hub neighbours; the hub part of ``common``
  is the number of bits two masks share;
* users go by numbers in the order of their ids, with the mask in the lowest
  bits, so a pair of numbers is all that scoring needs;
* every user is sent the whole friend lists of its ordinary friends and counts
  and ranks there, so pairs are never written, neither to be shuffled nor kept;
* a candidate reached only through hubs, sharing hub set S with u, can be
  beaten only by users that also neighbour all of S and have a smaller id.
  So it is among the first ``k + |N(u)| + 1`` members (by id) of the users
  whose mask contains S.  These member lists are ranked by a distributed
  sort, and each user looks up just those prefixes for each subset of its
  own mask.

All candidates are then scored exactly and the top k kept per user.  A hub's own
candidates are dealt into slices that are counted and ranked in parallel.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.graph import undirected_edges
from reviewlens.operators.graph_algorithms import _checkpoint
from reviewlens.operators.ranking import global_positions, top_k_per_group


def _subsets(mask):
    """All non-empty bit subsets of an integer mask column, as an array."""
    everything = F.sequence(F.lit(1), F.greatest(mask, F.lit(1)))
    return F.filter(everything, lambda s: (s.bitwiseAND(mask) == s) & (mask > 0))


def _rank_within(df: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``rank`` (1-based) of each row within ``group`` by ``order``.

    Rows are numbered over the whole table by ``global_positions`` and each
    group's first position is subtracted, so no group is gathered into one
    task.
    """
    positioned = global_positions(df, [group, order], "_pos")
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return positioned.join(starts, group).select(
        *df.columns, (F.col("_pos") - F.col("_start") + 1).alias("rank")
    )


# Prefix positions are generated in chunks of this many, so no row holds an
# array as long as a hub's degree.
_CHUNK = 10_000


def _positions(wanted: DataFrame) -> DataFrame:
    """Rows (u, subset, rank) for rank = 1..upto of every (u, subset, upto).

    Chunks of ``_CHUNK`` positions are spread over the cluster before they
    are expanded, so a hub's long range is neither one array nor one task.
    """
    chunks = wanted.select(
        "u", "subset", "upto",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("upto") - 1) / _CHUNK).cast("int"))).alias("chunk"),
    ).repartition("u", "subset", "chunk")
    first = F.col("chunk") * _CHUNK + 1
    last = F.least(F.col("upto"), (F.col("chunk") + 1) * _CHUNK)
    return chunks.select("u", "subset", F.explode(F.sequence(first, last)).alias("rank"))


# Slices that a hub's own candidates are dealt into.
_SLICES = 64

# Pairs that one task counts, so that its counts fit into memory.
_PAIRS_PER_TASK = 1_000_000


def _numbered_users(und: DataFrame, hub_ids: list[str], hubs: int) -> DataFrame:
    """(id, code) of every user: its place by id, then ``hubs`` bits that mark the hubs among its friends."""
    spark = und.sparkSession
    both = und.select("a", "b").unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hub_bits = spark.createDataFrame([(h, 1 << i) for i, h in enumerate(hub_ids)], "b string, bit long")
    masks = both.join(F.broadcast(hub_bits), "b", "left").groupBy(F.col("a").alias("id")).agg(F.coalesce(F.sum("bit"), F.lit(0)).alias("mask"))
    return global_positions(masks, ["id"]).select("id", (F.shiftleft(F.col("position").cast("long"), hubs) + F.col("mask")).alias("code"))


def friend_recommendations(edges: DataFrame, k: int = 5, hubs: int = 6,
                           min_hub_degree: int | None = None) -> DataFrame:
    """(user_id, rank, candidate_id, common) for the k best suggestions per user."""
    spark = edges.sparkSession
    und = _checkpoint(undirected_edges(edges))
    degree = und.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    if min_hub_degree is None:
        min_hub_degree = math.ceil(math.sqrt(2 * max(und.count(), 1)))
    # At most ``hubs`` rows reach the Spark driver.
    hub_ids = [
        row["id"]
        for row in degree.where(F.col("deg") > min_hub_degree)
        .orderBy(F.col("deg").desc(), F.col("id"))
        .limit(hubs)
        .collect()
    ]
    users = _checkpoint(_numbered_users(und, hub_ids, hubs))
    hub_codes = [row["code"] for row in users.where(F.col("id").isin(hub_ids)).collect()]
    mask = F.lit((1 << hubs) - 1)

    coded = und.join(users.select(F.col("id").alias("a"), F.col("code").alias("u")), "a").join(
        users.select(F.col("id").alias("b"), F.col("code").alias("v")), "b"
    )
    adj = _checkpoint(coded.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.u", "e.v"))

    # Candidates through ordinary middle users: each friend gets the whole list.
    is_hub = F.col("u").isin(hub_codes)
    lists = adj.where(~is_hub).groupBy("u").agg(F.collect_list("v").alias("friends"))
    received = lists.select(F.explode("friends").alias("u"), "friends")

    # Candidates reached only through hubs: prefixes of the member lists.
    masks = users.select(F.col("code").alias("u"), F.col("code").bitwiseAND(mask).alias("mask")).where("mask > 0")
    subsets = masks.select("u", F.explode(_subsets(F.col("mask"))).alias("subset"))
    ranked_members = _rank_within(subsets.select(F.col("u").alias("v"), "subset"), "subset", "v")
    upto = adj.groupBy("u").agg((F.count(F.lit(1)) + k + 1).alias("upto"))
    through_hubs = _positions(subsets.join(upto, "u")).join(ranked_members, ["subset", "rank"])

    def rows(found: DataFrame, shared: int, known: bool) -> DataFrame:
        """Candidates of ``u`` with the friends they stand for, or users that it knows."""
        return found.select("u", "slice", "friends", F.lit(shared).alias("shared"), F.lit(known).alias("known"))

    def one_by_one(found: DataFrame) -> DataFrame:
        part = F.when(is_hub, F.pmod(F.xxhash64("v"), F.lit(_SLICES))).otherwise(0).cast("int")
        return found.select("u", part.alias("slice"), F.array("v").alias("friends"))

    whole = F.lit(0).alias("slice")
    sent = (
        rows(received.where(~is_hub).select("u", whole, "friends"), 1, False)
        .unionByName(rows(one_by_one(received.where(is_hub).select("u", F.explode("friends").alias("v"))), 1, False))
        .unionByName(rows(one_by_one(through_hubs), 0, False))
        .unionByName(rows(lists.select("u", whole, "friends"), 0, True))
        .unionByName(rows(one_by_one(adj.where(is_hub)), 0, True))
    )
    pairs = lists.agg(F.sum(F.size("friends").cast("long") * F.size("friends"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / _PAIRS_PER_TASK))
    scored = (
        sent.repartition(tasks, "u", "slice")
        .select("u", "slice", F.explode("friends").alias("v"), "shared", "known")
        .groupBy("u", "slice", "v")
        .agg(F.sum("shared").alias("ordinary_common"), F.max("known").alias("known"))
        .where(~F.col("known") & (F.col("u") != F.col("v")))
        .select("u", "slice", "v", (F.col("ordinary_common") + F.bit_count(F.col("u").bitwiseAND(F.col("v")).bitwiseAND(mask))).alias("common"))
    )
    order = [F.col("common").desc(), F.col("v").asc()]
    best = top_k_per_group(top_k_per_group(scored, ["u", "slice"], order, k).drop("rank"), ["u"], order, k)
    return (
        best.join(users.select(F.col("code").alias("u"), F.col("id").alias("user_id")), "u")
        .join(users.select(F.col("code").alias("v"), F.col("id").alias("candidate_id")), "v")
        .select("user_id", F.col("rank").cast("int").alias("rank"), "candidate_id", "common")
    )
