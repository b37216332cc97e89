"""A Merkle tree over a dataset, with a proof for every row.

A row's leaf is the digest of its fields.  Leaves of one group form a tree, in
which every run of ``arity`` successive nodes is digested into their parent,
and the roots of the groups form another one, up to the root of the dataset.
With the siblings of its leaf and of all nodes above, a row can be checked
against the root without reading any other row.

On every level, each node is joined with its siblings by their computed
places, and the first node of every run emits the parent.  The siblings are
then handed down, level by level, so that each row gets its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved, written
from flowfit.operators.tables import sort_with_position

DIGEST = 64  # characters of a digest


def row_digest(*fields: Column) -> Column:
    """SHA-256, in hexadecimal, of the fields' lengths in bytes and values; a
    null is ``-``."""
    shown = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-"))
             for f in fields]
    return F.sha2(F.concat(*shown), 256)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``siblings``, the digests of a node's run but its own, in order."""
    slot = F.col("place") % arity
    for shift in range(1, arity):
        moved = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + shift) % arity
        other = nodes.select("tree", F.col("place").alias(f"place{shift}"), F.col("digest").alias(f"sibling{shift}"))
        nodes = nodes.withColumn(f"place{shift}", moved).join(other, ["tree", f"place{shift}"], "left")
    others = F.array(*[F.struct(F.col(f"place{s}").alias("place"), F.col(f"sibling{s}").alias("digest"))
                       for s in range(1, arity)])
    known = F.filter(F.array_sort(others), lambda s: s["digest"].isNotNull())
    return nodes.select("tree", "place", "size", "digest",
                        F.array_join(F.transform(known, lambda s: s["digest"]), "").alias("siblings"))


def _digest_up(digest: Column, place: Column, siblings: Column, arity: int) -> Column:
    """The parent of a node, which stands among its siblings by its place."""
    before = ((place % arity) * DIGEST).cast("int")
    return F.sha2(F.concat(F.left(siblings, before), digest, F.substr(siblings, before + 1)), 256)


def tree_paths(leaves: DataFrame, arity: int = 2) -> DataFrame:
    """``tree``, ``place``, the tree's ``root`` and the leaf's ``path``: the
    joined siblings on each level, from the leaf up.

    ``leaves`` holds ``digest``, the ``tree`` it belongs to, its ``place``
    there (0, 1, ... without gaps) and the tree's ``size``.  Each level is
    written and has an ``arity``-th of the rows below, so all levels together
    are about as large as the leaves.
    """
    levels = [written(_with_siblings(leaves, arity))]
    while not (open_trees := levels[-1].where("size > 1")).isEmpty():
        parents = open_trees.where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            _digest_up(F.col("digest"), F.col("place"), F.col("siblings"), arity).alias("digest"))
        levels.append(written(_with_siblings(parents, arity)))
    paths = None
    for height, nodes in reversed(list(enumerate(levels))):
        below = nodes.where("size = 1").select(
            "tree", "place", F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
        if paths is not None:
            above = paths.withColumnRenamed("place", "above")
            below = below.unionByName(
                nodes.where("size > 1").withColumn("above", F.floor(F.col("place") / arity)).join(above, ["tree", "above"])
                .select("tree", "place", "root", F.concat(F.array("siblings"), "path").alias("path")))
        paths = written(below) if height % 4 == 0 else below
    return paths


def folded(leaf: Column, place: Column, path: Column, arity: int = 2) -> Column:
    """The root that follows from a leaf, its place and its path."""
    start = F.struct(leaf.alias("digest"), place.cast("long").alias("place"))
    return F.aggregate(path, start, lambda node, siblings: F.struct(
        _digest_up(node["digest"], node["place"], siblings, arity).alias("digest"),
        F.floor(node["place"] / arity).alias("place")))["digest"]


def dataset_manifest(rows: DataFrame, group: str, order: str, leaf: Column, carried: dict[str, Column] | None = None,
                     arity: int = 2) -> DataFrame:
    """For every row of ``rows``: ``order``, ``leaf``, ``subroot`` (the root of
    its group), ``root`` (of all groups), and its proof: ``place`` and ``path``
    in the group's tree, ``group_place`` and ``group_path`` above it.

    Leaves of a group ascend by ``order``, nulls first, and rows with an equal
    one by digest; groups ascend likewise, a null group first.  Columns named
    in ``carried`` are computed from ``rows`` and added.  Equal rows have a
    leaf each.  An empty table has no root and gives no rows.
    """
    carried = carried or {}
    leaves = sort_with_position(rows.select(F.col(group).alias("group"), F.col(order).alias("key"), leaf.alias("leaf"),
                                            *[c.alias(name) for name, c in carried.items()]), ["group", "key", "leaf"])
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = saved(sort_with_position(groups, ["first"]).select(
        F.col("group").alias("of"), (F.col("position") - 1).alias("tree"), "first", "size"))
    leaves = written(leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "size", "key", "leaf", *carried))
    paths = tree_paths(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")), arity)
    subroots = paths.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                               F.lit(groups.count()).alias("size"), F.col("root").alias("digest"))
    above = tree_paths(subroots, arity).select(
        F.col("place").alias("tree"), "root", F.col("path").alias("group_path"))
    return (leaves.join(paths.withColumnRenamed("root", "subroot"), ["tree", "place"]).join(above, "tree")
            .select(F.col("key").alias(order), "leaf", "subroot", "root", "place", "path",
                    F.col("tree").alias("group_place"), "group_path", *carried))
