"""Iterative and structural algorithms on the friendship graph.

Each iteration is a join plus an aggregation; the Spark driver only sees one
scalar per iteration to decide whether to stop.  Intermediate results are
checkpointed into the shared checkpoint folder so that lineage stays short
and a lost executor only costs the current iteration.

The hub user who is the source of a tenth of all edges is the hot key of
every join on a user id.  Aggregations combine map-side, and adaptive
execution splits a skewed join partition (the other side has one row per
user), so no task carries the hub's edges alone.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators.graph import simple_edges, undirected_edges
from reviewlens.operators.ranking import global_positions
from reviewlens.session import remove_own_folder, shared_dir, work_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    An eager checkpoint runs the plan once to materialize it and again to
    write it; persisting first lets the write read the rows from the cache
    instead of computing the round a second time.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def _checkpoint_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return aggregate ``metrics`` gathered while writing it.

    The metrics are collected by the same Spark job that writes the
    checkpoint, so a round of an iterative algorithm costs one job.
    """
    observation = Observation(f"round-{uuid.uuid4().hex}")
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    written = _checkpoint(observed)
    return written, observation.get


@contextmanager
def _bucketed(df: DataFrame, key: str):
    """``df`` written once as a table bucketed by ``key`` in the shared folder.

    Iterations join this static table on ``key`` every round.  Reading it
    back bucketed lets each round's join shuffle only the other side, never
    the edges again (a checkpoint would not keep the partitioning).  The
    table is dropped with its files afterwards, so results must not read it.
    """
    spark = df.sparkSession
    name = f"reviewlens_edges_{uuid.uuid4().hex}"
    try:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        buckets = spark.sparkContext.defaultParallelism
    path = work_dir(spark, name)
    # Dealt by bucket first, so that each bucket is one file.
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_own_folder(spark, path)


class _Rounds:
    """The newest result of an iteration, as files in the shared folder.

    Each round is written once, with its metrics gathered by the same job, and
    the files of the round before are removed.  Shuffle files of finished
    rounds go when the JVM collects its garbage, which small rounds would not
    cause for a long time; so every few rounds ask for it.
    """

    _COLLECT_EVERY = 5

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = work_dir(spark, "rounds")
        self._count = 0

    def save(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """``df`` read back from its files, and the aggregate ``metrics`` over it."""
        observation = Observation(f"round-{uuid.uuid4().hex}")
        if metrics:
            df = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
        self._count += 1
        path = f"{self._folder}/{self._count}"
        df.write.parquet(path)
        if self._count > 1:
            remove_own_folder(self._spark, f"{self._folder}/{self._count - 1}")
        if self._count % self._COLLECT_EVERY == 0:
            self._spark.sparkContext._jvm.System.gc()
        return self._spark.read.schema(df.schema).parquet(path), observation.get if metrics else {}


def _numbered(edges: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All users as (user_id, user), and ``links`` (src, dst) by these numbers.

    Numbers follow the order of ids, so ties by number are ties by id.  Rounds
    then move and compare eight bytes a user, however long the ids are.
    """
    users = global_positions(all_users(edges), ["user_id"], "user")
    users, _ = _Rounds(edges.sparkSession).save(users)
    src = users.select(F.col("user_id").alias("src"), F.col("user").alias("src_user"))
    dst = users.select(F.col("user_id").alias("dst"), F.col("user").alias("dst_user"))
    numbered = links.join(src, "src").join(dst, "dst")
    return users, numbered.select(F.col("src_user").alias("src"), F.col("dst_user").alias("dst"))


def _symmetric(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected simple edge, as (src, dst)."""
    und = undirected_edges(edges)
    return und.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        und.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def all_users(edges: DataFrame) -> DataFrame:
    """Distinct non-null user ids from either column."""
    return (
        edges.select(F.col("src_user_id").alias("user_id"))
        .unionByName(edges.select(F.col("dst_user_id").alias("user_id")))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each user with the least id in its undirected component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    rewire the edges until every component is a star around its least id,
    in O(log^2 n) rounds whatever the graph's diameter (label propagation
    would need as many rounds as the longest shortest path).

    * large-star: every user u links each neighbour v > u to the least id
      among u and its neighbours;
    * small-star: every user u links itself and each neighbour v < u to the
      least of them.

    A round is finished when every user is either a centre (all neighbours
    larger) or a leaf with exactly one, smaller, neighbour; the centre is
    then the component's least id.  Users seen only in self-loops or next to
    a null end are their own component.
    """
    users = _checkpoint(all_users(edges))
    links = _checkpoint(_symmetric(edges).select(F.col("src").alias("u"), F.col("dst").alias("v")))
    if links.isEmpty():
        return users.select("user_id", F.col("user_id").alias("component"))
    while True:
        around = links.groupBy("u").agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("n"))
        centre_or_leaf = (F.col("least") > F.col("u")) | ((F.col("n") == 1) & (F.col("least") < F.col("u")))
        # The star check is gathered while the large-star step is written.
        check = Observation(f"stars-{uuid.uuid4().hex}")
        observed = around.observe(check, F.count(F.when(~centre_or_leaf, F.lit(1))).alias("misplaced"))
        # Large-star: neighbours above u now hang off the least id around u.
        large = (
            links.join(observed, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.least("u", "least").alias("b"))
        )
        rewired = _checkpoint(_both_ways(large))
        if check.get["misplaced"] == 0:
            centre = around.select("u", F.least("u", "least").alias("component"))
            return users.join(centre.withColumnRenamed("u", "user_id"), "user_id", "left").select(
                "user_id", F.coalesce("component", "user_id").alias("component")
            )
        # Small-star: u and its smaller neighbours hang off the least of them.
        below = rewired.where(F.col("v") < F.col("u"))
        lowest = below.groupBy("u").agg(F.min("v").alias("least"))
        # Every link is handled at its larger end, so links of users without
        # smaller neighbours are rewired there.
        small = below.join(lowest, "u").select(F.col("v").alias("a"), F.col("least").alias("b")).unionByName(
            lowest.select(F.col("u").alias("a"), F.col("least").alias("b"))
        )
        links = _checkpoint(_both_ways(small))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Distinct (u, v) links in both directions from (a, b) pairs, self-links dropped."""
    both = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    return pairs.where(F.col("a") != F.col("b")).select(F.inline(both)).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all users.

    Links are distinct (src, dst) pairs with both ends non-null, self-loops
    included.  Steps shrink by the damping factor d, so what all later steps
    can still add is about d/(1-d) times the last one; iteration stops when
    that is below ``tolerance`` of every user's own rank.  The test does not
    depend on the number of users.  Ranks sum to 1.
    """
    links = (
        edges.select(F.col("src_user_id").alias("src"), F.col("dst_user_id").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    users, links = _numbered(edges, links)
    with _bucketed(links, "src") as bucketed:
        ranks = _pagerank_rounds(users, bucketed, damping, tolerance)
    return users.join(ranks, "user").select("user_id", "rank")


def _pagerank_rounds(users: DataFrame, links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    rounds = _Rounds(users.sparkSession)
    n = users.count()
    if n == 0:
        return users.select("user", F.lit(0.0).alias("rank"))
    out_links = links.groupBy(F.col("src").alias("user")).agg(F.count(F.lit(1)).alias("out_links"))
    ranks = users.join(out_links, "user", "left").select(
        "user", F.coalesce("out_links", F.lit(0)).alias("out_links"), F.lit(1.0 / n).alias("rank")
    )
    mass = F.sum(F.when(F.col("out_links") == 0, F.col("rank")))
    ranks, stats = rounds.save(ranks, dangling=mass)
    while True:
        shares = ranks.where(F.col("out_links") > 0).select(
            F.col("user").alias("src"), (F.col("rank") / F.col("out_links")).alias("share")
        )
        base = (1 - damping) / n + damping * (stats["dangling"] or 0.0) / n
        # Every user's own row meets the shares it receives in one aggregation.
        received = links.join(shares, "src").select(F.col("dst").alias("user"), "share")
        updated = (
            received.unionByName(ranks.withColumnRenamed("rank", "previous"), allowMissingColumns=True)
            .groupBy("user")
            .agg(F.sum("share").alias("received"), F.max("out_links").alias("out_links"), F.max("previous").alias("previous"))
            .select(
                "user",
                "out_links",
                (F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank"),
                "previous",
            )
        )
        updated, stats = rounds.save(
            updated, change=F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")), dangling=mass
        )
        ranks = updated.select("user", "out_links", "rank")
        if damping / (1 - damping) * stats["change"] <= tolerance:
            return ranks.select("user", "rank")


def _ordered_edges(edges: DataFrame) -> DataFrame:
    """Undirected simple edges oriented from lower to higher (degree, id).

    Under this order every user has at most sqrt(2m) out-neighbours, which
    bounds the paths enumerated by triangle counting by O(m^1.5) in total,
    and the hub (highest degree) has no out-neighbours at all.
    """
    und = _checkpoint(undirected_edges(edges))
    ends = und.select(F.col("a").alias("user_id")).unionByName(und.select(F.col("b").alias("user_id")))
    degree = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    da = degree.select(F.col("user_id").alias("a"), F.col("deg").alias("deg_a"))
    db = degree.select(F.col("user_id").alias("b"), F.col("deg").alias("deg_b"))
    keyed = und.join(da, "a").join(db, "b")
    a_first = (F.col("deg_a") < F.col("deg_b")) | (
        (F.col("deg_a") == F.col("deg_b")) & (F.col("a") < F.col("b"))
    )
    return keyed.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
    )


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Per user with an edge, the triangles of the undirected simple graph it is in.

    Each triangle is found once as a path lo -> mid -> hi in the degree order
    closed by the edge lo -> hi, and then credited to its three users.
    """
    ordered = _checkpoint(_ordered_edges(edges))
    first = ordered.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    second = ordered.select(F.col("lo").alias("v"), F.col("hi").alias("w"))
    closing = ordered.select(F.col("lo").alias("u"), F.col("hi").alias("w"))
    triangles = first.join(second, "v").join(closing, ["u", "w"], "left_semi")
    credited = triangles.select(F.explode(F.array("u", "v", "w")).alias("user_id"))
    counts = credited.groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    users = ordered.select(F.col("lo").alias("user_id")).unionByName(
        ordered.select(F.col("hi").alias("user_id"))
    ).distinct()
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")
    )


def k_core(edges: DataFrame) -> DataFrame:
    """Core number of every user with an edge in the undirected simple graph.

    Distributed h-index iteration: every user starts at its degree and
    repeatedly lowers its estimate to the h-index of its neighbours'
    estimates; the fixed point is the core number.  The h-index is computed
    from a histogram of neighbour estimates (one row per user and distinct
    estimate), so a hub's neighbours are never gathered into one list.
    """
    users, links = _numbered(edges, _symmetric(edges))
    with _bucketed(links, "src") as sym:
        cores = _k_core_rounds(sym)
    return users.join(cores, "user").select("user_id", F.col("core").cast("int").alias("core"))


def _k_core_rounds(sym: DataFrame) -> DataFrame:
    rounds = _Rounds(sym.sparkSession)
    first = sym.groupBy(F.col("src").alias("user")).agg(F.count(F.lit(1)).alias("core"))
    estimate, stats = rounds.save(first.withColumn("changed", F.lit(True)), users=F.count(F.lit(1)), changed=F.count_if("changed"))
    while stats["changed"]:
        values = estimate.select(F.col("user").alias("src"), F.col("core").alias("value"), "changed")
        if 4 * stats["changed"] > stats["users"]:
            seen = sym.join(values, "src").select(F.col("dst").alias("user"), "value")
        else:
            # Few moved: only their neighbours can move next.
            moved = values.where("changed").select("src")
            near = sym.join(moved, "src").select(F.col("dst").alias("src")).distinct()
            around = sym.join(near, "src").select(F.col("src").alias("user"), F.col("dst").alias("src"))
            seen = around.join(values, "src").select("user", "value")
        histogram = seen.groupBy("user", "value").agg(F.count(F.lit(1)).alias("n"))
        at_least = Window.partitionBy("user").orderBy(F.col("value").desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        h_index = (
            histogram.withColumn("cum", F.sum("n").over(at_least))
            .groupBy("user")
            .agg(F.max(F.least("value", "cum")).alias("h"))
        )
        updated = estimate.join(h_index, "user", "left").select(
            "user", F.least("core", "h").alias("core"), F.coalesce(F.col("h") < F.col("core"), F.lit(False)).alias("changed")
        )
        estimate, stats = rounds.save(updated, users=F.count(F.lit(1)), changed=F.count_if("changed"))
    return estimate.select("user", "core")


def busiest_source(edges: DataFrame) -> str | None:
    """The source user with most edge rows (ties: least id); one row to the driver."""
    top = (
        edges.where(F.col("src_user_id").isNotNull())
        .groupBy("src_user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("src_user_id").asc())
        .limit(1)
        .collect()
    )
    return top[0]["src_user_id"] if top else None


def hops_from_user(edges: DataFrame, source: str | None = None) -> DataFrame:
    """Least number of directed hops from ``source`` to every reachable user.

    Breadth-first search one frontier at a time; the default source is the
    user with the most outgoing edges.
    """
    spark: SparkSession = edges.sparkSession
    if source is None:
        source = busiest_source(edges)
    schema = "user_id string, hops int"
    if source is None:
        return spark.createDataFrame([], schema)
    links = simple_edges(edges).select(F.col("src_user_id").alias("user_id"), F.col("dst_user_id").alias("next"))
    with _bucketed(links, "user_id") as bucketed:
        return _search_rounds(spark, bucketed, source, schema)


def _search_rounds(spark: SparkSession, links: DataFrame, source: str, schema: str) -> DataFrame:
    reached = _checkpoint(spark.createDataFrame([(source, 0)], schema))
    frontier = reached
    for step in count(1):
        candidates = frontier.select("user_id").join(links, "user_id").select(
            F.col("next").alias("user_id")
        ).distinct()
        fresh = candidates.join(reached, "user_id", "left_anti").select(
            "user_id", F.lit(step).cast("int").alias("hops")
        )
        grown, stats = _checkpoint_observed(reached.unionByName(fresh), deepest=F.max("hops"))
        if stats["deepest"] != step:
            return grown
        reached = grown
        frontier = grown.where(F.col("hops") == step)


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by label propagation on the undirected graph.

    Every user starts with its own id as label and adopts the label most
    common among itself and its neighbours (ties: least label).  Half of the
    users, chosen by a hash of their id, move per round, so two friends cannot
    swap labels for ever.  Stops when a round of both halves changes nothing or
    a labelling comes back.  Users without neighbours keep their own label.
    """
    users, links = _numbered(edges, _symmetric(edges))
    with _bucketed(links, "dst") as sym:
        labels = _label_rounds(users, sym)
    names = users.select(F.col("user").alias("label"), F.col("user_id").alias("community"))
    return users.join(labels, "user").join(names, "label").select("user_id", "community")


def _label_rounds(users: DataFrame, sym: DataFrame) -> DataFrame:
    rounds = _Rounds(users.sparkSession)
    half = F.pmod(F.xxhash64("user_id"), F.lit(2)).alias("half")
    labels, _ = rounds.save(users.select("user", half, F.col("user").alias("label")))
    if labels.isEmpty():
        return labels
    seen: set[tuple[int, int | None]] = set()
    quiet = 0
    for step in count():
        votes = (
            sym.join(labels.select(F.col("user").alias("dst"), "label"), "dst")
            .select(F.col("src").alias("user"), "label")
            .unionByName(labels.select("user", "label"))
            .groupBy("user", "label")
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        winner = votes.groupBy("user").agg(F.min_by("label", F.struct(-F.col("votes"), "label")).alias("winner"))
        moves = F.col("half") == step % 2
        updated = labels.join(winner, "user").select(
            "user",
            "half",
            F.when(moves, F.col("winner")).otherwise(F.col("label")).alias("label"),
            (moves & (F.col("winner") != F.col("label"))).alias("changed"),
        )
        updated, stats = rounds.save(
            updated, changed=F.max("changed"), labelling=F.bit_xor(F.xxhash64("user", "label"))
        )
        labels = updated.select("user", "half", "label")
        quiet = 0 if stats["changed"] else quiet + 1
        state = (step % 2, stats["labelling"])
        if quiet == 2 or (stats["changed"] and state in seen):
            return labels
        seen.add(state)


def shared_businesses(edges: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Each friendship with each business that both of its users reviewed.

    ``reviewed`` holds distinct (user_id, business_id) and is read repeatedly.

    For each edge the user with fewer reviewed businesses is expanded and
    each of its businesses is probed in the other user's set, so the work is
    the sum over edges of the smaller set, and the hub with many friends but
    few reviews costs little.
    """
    sizes = reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = simple_edges(edges)
    sized = pairs.join(
        sizes.select(F.col("user_id").alias("src_user_id"), F.col("n").alias("n_src")), "src_user_id"
    ).join(sizes.select(F.col("user_id").alias("dst_user_id"), F.col("n").alias("n_dst")), "dst_user_id")
    src_smaller = (F.col("n_src") < F.col("n_dst")) | (
        (F.col("n_src") == F.col("n_dst")) & (F.col("src_user_id") <= F.col("dst_user_id"))
    )
    plan = sized.select(
        "src_user_id",
        "dst_user_id",
        F.when(src_smaller, F.col("src_user_id")).otherwise(F.col("dst_user_id")).alias("user_id"),
        F.when(src_smaller, F.col("dst_user_id")).otherwise(F.col("src_user_id")).alias("other"),
    )
    expanded = plan.join(reviewed, "user_id")
    probe = reviewed.select(F.col("user_id").alias("other"), "business_id")
    return expanded.join(probe, ["other", "business_id"], "left_semi").select("src_user_id", "dst_user_id", "business_id")


def friend_co_reviews(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per friendship edge, the number of businesses both of its users reviewed."""
    reviewed = _checkpoint(
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select("user_id", "business_id")
        .distinct()
    )
    return shared_businesses(edges, reviewed).groupBy("src_user_id", "dst_user_id").agg(
        F.count(F.lit(1)).alias("shared_businesses")
    )
