"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one hash tree per group, ordered by id; the tops of these
trees are the leaves of a last tree, whose top stands for the whole dataset.
Whoever holds a row, its proof and that digest can tell whether the row is
unchanged, without any other row.

The trees are rolled up in blocks of bounded size.  Within a block, the digits
of a row's rank are grouped away one after the other, and each node takes in its
children as nested structs.  Opening such a block gives the proofs of all its
leaves at once; only whole blocks are joined with what lies above them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import stored

#: Nodes that are hashed together.
RUN = 2
#: Tree levels per block: at most RUN ** LEVELS leaves are ever nested in one row.
LEVELS = 8

#: What is hashed to the left and to the right of a node on its way up.
_STEP = "array<struct<left:string,right:string>>"


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, ``:`` and its text, or ``-`` if null.

    The lengths keep rows apart whose values differ only in where one ends.
    """
    values = [c.cast("string") for c in columns]
    return _digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)))


def fold(leaf: Column, proof: Column) -> Column:
    """The top digest that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: _digest(F.concat(step["left"], below, step["right"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf up and from left to right."""
    return _digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` in its ``group``, from 0, and the ``height`` of the group's tree.

    Rows are sorted over all tasks and numbered where they lie; a group spread
    over many tasks needs only the row count of each.
    """
    at = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn("at", at), "ranks")
    part = F.shiftright("at", 33)
    counts = rows.groupBy(part.alias("part"), "group").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    height = F.aggregate(
        F.sequence(F.lit(1), F.lit(62)),
        F.lit(0),
        lambda height, level: F.when(F.pow(F.lit(float(RUN)), level - 1) < F.sum("n").over(whole), level).otherwise(height),
    )
    counts = counts.select("part", "group", (before - F.col("first")).alias("shift"), height.alias("height"))
    return rows.withColumn("part", part).join(counts, ["part", "group"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes: its top digest, and all its nodes nested below ``node``.

    ``nodes`` has ``group``, ``height`` (levels still above), ``rank`` and the
    struct ``node`` with a ``digest``; so has the result.
    """
    blocks = nodes.withColumn("block", F.floor(F.col("rank") / RUN**LEVELS)).repartition("group", "block")
    for level in range(LEVELS):
        child = F.struct((F.col("rank") % RUN).alias("digit"), "node")
        blocks = blocks.groupBy("group", "height", "block", F.floor(F.col("rank") / RUN).alias("rank")).agg(F.sort_array(F.collect_list(child)).alias("children"))
        children = F.transform("children", lambda c: c["node"])
        joined = _digest(F.array_join(F.transform("children", lambda c: c["node"]["digest"]), ""))
        # Above the top of a small tree, its only node is passed on unchanged.
        digest = F.when(F.col("height") > level, joined).otherwise(F.col("children")[0]["node"]["digest"])
        blocks = blocks.select("group", "height", "block", "rank", F.struct(digest.alias("digest"), children.alias("children")).alias("node"))
    return blocks.select("group", (F.col("height") - LEVELS).alias("height"), F.col("block").alias("rank"), "node")


def _leaves(node: Column, level: int, proof: Column) -> Column:
    """The nodes that went into a block, each with the steps from it to the top that ``proof`` leads to."""
    if level == 0:
        return F.array(F.struct(node.alias("node"), proof.alias("proof")))
    children = node["children"]

    def below(child: Column, place: Column) -> Column:
        digests = F.transform(children, lambda c: c["digest"])
        left, right = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.lit(RUN))
        step = F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))
        # ``height`` counts the levels above the block.
        real = F.col("height") + LEVELS >= level
        return _leaves(child, level - 1, F.concat(F.when(real, step).otherwise(F.array().cast(_STEP)), proof))

    return F.flatten(F.transform(children, below))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of these blocks, and so on until every group has a single one."""
    levels = []
    while True:
        blocks = stored(_roll_up(nodes), "blocks")
        levels.append(blocks)
        if blocks.where("height > 0").isEmpty():
            return levels
        node = F.struct(F.col("node.digest").alias("digest"), F.col("rank").alias("key"))
        nodes = blocks.select("group", "height", "rank", node.alias("node"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """All nodes of the lowest level with their proofs; ``above`` has ``group``, ``proof`` and what else to hand down."""
    handed = [c for c in above.columns if c not in ("group", "proof")]
    above = above.withColumn("rank", F.lit(0).cast("long"))
    for number, blocks in reversed(list(enumerate(levels))):
        inside = F.inline(_leaves(F.col("node"), LEVELS, F.col("proof")))
        above = blocks.join(above, ["group", "rank"]).select("group", *handed, inside)
        if number:
            above = above.select("group", *handed, F.col("node.key").alias("rank"), "proof")
    return above


def dataset_manifest(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", keep: tuple[str, ...] = ()) -> DataFrame:
    """The digest ``leaf`` of every row, and its proof.

    Returns one row per input row: ``id_col``, the columns ``keep``, ``leaf``,
    ``subroot`` (the top of the group's tree), ``root`` (of the whole dataset)
    and ``proof``, an array with one step per level from the leaf to the root:
    the digests hashed to its left and to its right, both empty where a node
    was the last of its level and alone.

    Leaves ascend by id within a group, groups by their UTF-8 bytes; nulls come
    first in both.  Rows that share an id are ordered by their digest.  A table
    without rows has no root and gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))  # a null sorts first
    kept = F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"keep_{c}") for c in keep))
    leaves = rows.select(group.alias("group"), F.col(id_col).alias("id"), leaf.alias("digest"), kept.alias("kept"))
    node = F.struct("digest", "kept")
    trees = _climb(_ranked(leaves, ["id", "digest"]).select("group", "height", "rank", node.alias("node")))
    tops = trees[-1].select(F.lit("").alias("group"), F.col("group").alias("name"), F.col("node.digest").alias("digest"))
    node = F.struct("digest", F.col("name").alias("key"))
    last = _climb(_ranked(tops, ["name"]).select("group", "height", "rank", node.alias("node")))
    root = last[-1].select("group", F.col("node.digest").alias("root"), F.array().cast(_STEP).alias("proof"))
    groups = _descend(last, root).select(F.col("node.key").alias("group"), F.col("node.digest").alias("subroot"), "root", "proof")
    kept = [F.col("node.kept.id").alias(id_col), *(F.col(f"node.kept.keep_{c}").alias(c) for c in keep)]
    return _descend(trees, groups).select(*kept, F.col("node.digest").alias("leaf"), "subroot", "root", "proof")
