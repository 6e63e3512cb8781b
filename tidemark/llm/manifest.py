"""Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is part of it.

A row's digest is a leaf. The leaves of a group, in order of id, are hashed in runs of ``FANOUT``
until one digest is left, and the groups' digests likewise. A proof needs a leaf's siblings on every
level. They are gathered by pointer jumping: each node holds its siblings towards some ancestor, and
joining nodes to their ancestors doubles the distance, so a tree of any height takes a few joins.

Leaves stay together in their runs, sixteen to a row, until the very end. So the joins see a
sixteenth of the rows, and what they look up is sixteen or more times smaller again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

FANOUT = 16
#: The tree over the groups' digests; other trees are numbered by their group's place.
TOP = -1
NODE = "struct<tree:bigint,level:bigint,at:bigint>"
SIBLINGS = "array<struct<before:string,after:string>>"


def hashed(*texts: Column) -> Column:
    """Hexadecimal SHA-256 of texts, one after the other."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(columns: list[Column | str]) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value; a hyphen for null."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return hashed(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Number the rows of each group from 0 as ``at``, and count them as ``n``, without gathering a group in one task.

    Rows are dealt into ranges, and a row's number is its place in its range plus the rows of the
    ranges before. Equal rows may be numbered either way.
    """
    dealt = stored(rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id()), "manifest")
    sizes = dealt.groupBy(*group, "part").agg(F.count(F.lit(1)).alias("size"))
    ranges = Window.partitionBy(*group)  # a row for each range of a group
    before = F.sum("size").over(ranges.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("part").alias("_part"), F.coalesce(before, F.lit(0)).alias("first"), F.sum("size").over(ranges).alias("n"))
    same = F.col("part") == F.col("_part")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = F.row_number().over(Window.partitionBy(*group, "part").orderBy(*order)) - 1
    placed = dealt.withColumn("within", within).join(firsts, same)
    return placed.select(*rows.columns, (F.col("first") + F.col("within")).alias("at"), "n")


def node(tree: Column | str, level: int | Column, at: Column) -> Column:
    """The address of a node."""
    level = F.lit(level) if isinstance(level, int) else level
    return F.struct((F.col(tree) if isinstance(tree, str) else tree).cast("long").alias("tree"), level.cast("long").alias("level"), at.cast("long").alias("at"))


def above(count: Column) -> Column:
    """Nodes on the level above ``count`` nodes."""
    return F.ceil(count / FANOUT).cast("long")


def siblings(children: str, at: Column) -> Column:
    """Digests of a run before and after place ``at``, each joined."""
    joined = lambda part: F.array_join(F.transform(part, lambda c: c["hash"]), "")
    return F.struct(
        joined(F.filter(children, lambda c: c["at"] < at)).alias("before"), joined(F.filter(children, lambda c: c["at"] > at)).alias("after")
    )


def grow(nodes: DataFrame, level: int) -> tuple[DataFrame, list[DataFrame]]:
    """Hash the nodes of trees (``tree, at, hash, n``), all on ``level``, up to one for each tree.

    Returns the last node of each tree with its ``level``, and the links of all others, level by level:
    ``node``, its ``ancestor`` one level up, the ``siblings`` on the way, and whether that ancestor is the ``last``.
    """
    tops, links = [], []
    while True:
        tops.append(nodes.where("n = 1").select("tree", F.lit(level).alias("level"), "at", "hash"))
        runs = nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("children"), F.max("n").alias("n")
        )
        runs = stored(runs, "manifest")
        if runs.isEmpty():
            break
        child = runs.select("tree", "run", "children", F.explode("children.at").alias("at"), (F.col("n") <= FANOUT).alias("last"))
        links.append(
            child.select(
                node("tree", level, F.col("at")).alias("node"),
                node("tree", level + 1, F.col("run")).alias("ancestor"),
                F.array(siblings("children", F.col("at"))).alias("siblings"),
                "last",
            )
        )
        nodes = runs.select("tree", F.col("run").alias("at"), hashed(F.array_join("children.hash", "")).alias("hash"), above(F.col("n")).alias("n"))
        level += 1
    return reduce(DataFrame.unionByName, tops), links


def paths_to_root(links: DataFrame) -> DataFrame:
    """From links to the next ancestor to all siblings up to the root, by doubling the distance each time.

    After ``k`` joins a node's siblings reach ``2^k`` levels up. What lies lower in a group's tree than
    that is no one's ancestor any more and is left out of the join, so the side that many nodes point to is
    small when they do, and large only when few point to each of its rows.
    """
    paths, distance = stored(links, "manifest"), 1
    while not paths.where(F.col("ancestor").isNotNull()).isEmpty():
        reached = paths.where((F.col("node.level") > distance) | (F.col("node.tree") == TOP)).select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("further"), F.col("siblings").alias("more"), F.col("subroot").alias("of_group")
        )
        joined = paths.join(reached, "ancestor", "left")
        paths = stored(
            joined.select(
                "node",
                F.col("further").alias("ancestor"),
                F.concat("siblings", F.coalesce("more", F.array().cast(SIBLINGS))).alias("siblings"),
                F.coalesce("subroot", "of_group").alias("subroot"),
            ),
            "manifest",
        )
        distance *= 2
    return paths


def merkle_proofs(
    documents: DataFrame, columns: list[str], found: list[Column | str] | None = None, key: str = "doc_id", group: str = "source"
) -> DataFrame:
    """Each row's leaf, its group's digest, the root, its proof, and whether the row still leads to the root.

    ``columns`` make up a leaf. ``found`` are the same columns as they are now, to be checked against
    the manifest; unchanged unless given. ``proof`` lists the siblings on each level, from the row's own run
    to the root: those ``before`` and those ``after``, joined. ``folded_root`` is the root that follows
    from the row as found and the proof, ``verified`` whether it is the right one.

    Rows without a group form one, which comes first, and rows without an id come first in their group. Nulls
    anywhere have a digest of their own. Repeated rows are leaves each; an empty table gives an empty result.
    """
    leaves = documents.select(
        F.col(key).alias("key"), F.col(group).alias("group"), row_digest(columns).alias("hash"), row_digest(found or columns).alias("found")
    )
    placed = numbered(stored(leaves, "manifest"), ["group"], ["key", "hash"])
    groups = numbered(placed.where("at = 0").select("group", F.col("n").alias("rows")), [], ["group"])
    trees = stored(groups.select(F.col("group").alias("_group"), F.col("at").alias("tree"), F.col("n").alias("groups")), "manifest")
    runs = stored(
        placed.join(trees, F.col("group").eqNullSafe(F.col("_group")))
        .groupBy("tree", F.floor(F.col("at") / FANOUT).alias("run"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "key", "hash", "found"))).alias("children"), F.max("n").alias("n")),
        "manifest",
    )
    lone = F.col("n") == 1  # a group of one row: the leaf itself is the group's digest
    own = F.when(lone, F.col("children")[0]["hash"]).otherwise(hashed(F.array_join("children.hash", "")))
    subroots, links = grow(runs.select("tree", F.col("run").alias("at"), own.alias("hash"), above(F.col("n")).alias("n")), 1)
    subroots = stored(subroots.join(trees.select("tree", "groups"), "tree"), "manifest")
    root, top_links = grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), "hash", F.col("groups").alias("n")), 0)
    found_root = root.first()
    # A group's last node is a leaf of the top tree and takes over that leaf's link. The root is no one's ancestor.
    none = F.lit(None).cast("string").alias("subroot")
    ends = subroots.select(node("tree", F.col("level"), F.col("at")).alias("end"), F.col("tree").alias("place"), F.col("hash").alias("subroot"))
    steps = [link.select("node", "ancestor", "siblings", none) for link in links]
    if top_links:
        first, *rest = [link.withColumn("ancestor", F.when(~F.col("last"), F.col("ancestor"))) for link in top_links]
        steps += [link.select("node", "ancestor", "siblings", none) for link in rest]
        steps.append(first.join(ends, F.col("node.at") == F.col("place")).select(F.col("end").alias("node"), "ancestor", "siblings", "subroot"))
    else:  # one group, or none: its digest is the root
        steps.append(ends.select(F.col("end").alias("node"), F.lit(None).cast(NODE).alias("ancestor"), F.array().cast(SIBLINGS).alias("siblings"), "subroot"))
    all_links = reduce(DataFrame.unionByName, steps)
    paths = paths_to_root(all_links).select("node", F.col("siblings").alias("above"), "subroot")

    children = runs.withColumn("node", node("tree", 1, F.col("run"))).join(paths, "node").select("*", F.explode("children").alias("child"))
    beside = siblings("children", F.col("child.at"))
    proof = F.when(lone, F.col("above")).otherwise(F.concat(F.array(beside), "above"))
    folded = F.aggregate("proof", F.col("child.found"), lambda below, s: hashed(s["before"], below, s["after"]))
    root_hash = F.lit(found_root["hash"] if found_root else None).cast("string")
    proven = children.select("child", "subroot", proof.alias("proof")).select("*", folded.alias("folded_root"))
    return proven.select(
        F.col("child.key").alias(key),
        F.col("child.hash").alias("leaf"),
        "subroot",
        root_hash.alias("root"),
        "proof",
        "folded_root",
        (F.col("folded_root") == root_hash).alias("verified"),
    )
