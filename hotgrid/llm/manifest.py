"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of a tree for each group, and the groups' roots those of one
more tree. Leaves are dealt into aligned blocks. A block keeps each level of its
subtree as one string of digests at fixed width: a parent is the digest of a
substring, and the siblings of a node are the substrings to its left and right.
The blocks' roots are the leaves of the next round, until one is left.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.common import written
from hotgrid.operators.ranking import with_position

#: Hexadecimal digits of a SHA-256 digest.
WIDTH = 64
#: How many nodes share a parent.
FAN_OUT = 8
#: Levels that a block climbs, so it has up to 8 ** 3 leaves and its longest string 32 KB.
CLIMB = 3
BLOCK = FAN_OUT**CLIMB
#: The nodes to the left and right of one on the way up, level by level.
SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of the values with their UTF-8 lengths before them; null is ``-``, so no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def root_from(leaf: str | Column, siblings: str | Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def siblings_digest(siblings: str | Column) -> Column:
    """SHA-256 of all siblings, from the leaf's up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _parents(level: Column) -> Column:
    run = WIDTH * FAN_OUT
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "")


def _beside(level: Column, node: Column) -> Column:
    """The other nodes of the run that ``node`` (counted from 0) is in."""
    place = node % FAN_OUT
    left = F.substring(level, (node - place) * WIDTH + 1, place * WIDTH)
    return F.struct(left.alias("left"), F.substring(level, (node + 1) * WIDTH + 1, (FAN_OUT - 1 - place) * WIDTH).alias("right"))


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (group, key, digest, row) with their ``place`` in the group from 0 and its size ``n``.

    Places come from one sort of all rows. Where a group begins is joined by
    group and partition of the sort, so that a large group is many keys.
    """
    placed = with_position(leaves, [F.col("group"), F.col("key"), F.col("digest")], "position", keep_parts=True)
    group = Window.partitionBy("group")
    parts = placed.groupBy("group", "_part").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    spans = parts.select("group", "_part", F.min("first").over(group).alias("first"), F.sum("n").over(group).alias("n"))
    return placed.join(spans, ["group", "_part"]).select("group", (F.col("position") - F.col("first")).alias("place"), "n", "digest", "row")


def _climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(group, place, row, siblings, top) of ``nodes`` (group, place, n, digest, row).

    ``above`` gets the group's roots (group, digest) and returns (group,
    siblings, top): what lies over them. Every round leaves one node in 512.
    """
    dealt = nodes.groupBy("group", "n", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")
    )
    levels = dealt.withColumn("level0", F.array_join("nodes.digest", ""))
    for i in range(CLIMB):  # a group stops where one node is left
        levels = levels.withColumn(f"level{i + 1}", F.when(F.col("n") > FAN_OUT**i, _parents(F.col(f"level{i}"))))
    blocks = written(levels.withColumn("digest", F.coalesce(*(f"level{i}" for i in range(CLIMB, -1, -1)))), "manifest")
    if blocks.where(F.col("n") > BLOCK).isEmpty():
        over = above(blocks.select("group", "digest")).withColumn("block", F.lit(0).cast("long"))
    else:
        roots = blocks.select("group", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest", F.lit(None).cast("int").alias("row"))
        over = _climb(roots, above).select("group", F.col("place").alias("block"), "siblings", "top")

    def found(node: Column, at: Column) -> Column:
        own = [F.when(F.col("n") > FAN_OUT**i, _beside(F.col(f"level{i}"), F.floor(at / FAN_OUT**i).cast("int"))) for i in range(CLIMB)]
        way = F.concat(F.filter(F.array(*own), lambda s: s.isNotNull()), F.col("siblings"))
        return F.struct(node["place"].alias("place"), node["row"].alias("row"), way.alias("siblings"))

    each = F.explode(F.transform("nodes", found)).alias("node")
    return blocks.join(over, ["group", "block"]).select("group", "top", each).select("group", "node.*", "top")


def _one_root(groups: DataFrame) -> DataFrame:
    """(group, siblings, top) of the groups' roots (group, digest); ``top`` has the group's own root and that of all."""
    last = lambda root: root.select("group", F.array().cast(SIBLINGS).alias("siblings"), F.col("digest").alias("top"))
    leaves = groups.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest", F.struct("group", "digest").alias("row"))
    found = _climb(_numbered(leaves), last)
    return found.select("row.group", "siblings", F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top"))


def build_manifest(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, the root of their group, ``root``, that of all, and ``siblings``, the proof.

    ``leaf`` is a row's digest (see ``row_digest``), ``key`` orders the rows of
    a group, and groups follow each other bytewise, null first. A row is as
    published if ``root_from`` its present digest and ``siblings`` is the root.

    Rows without a key come first in their group. Rows with equal keys are
    leaves of their own, in the order of their digests. A lone leaf is its
    group's root, a lone group's root that of all; an empty table has none.
    Columns named like one of the three new ones are replaced.
    """
    rows = rows.drop("subroot", "root", "siblings")
    leaves = written(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),  # null before the empty name
        F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*(rows[c] for c in rows.columns)).alias("row"),
    ), "leaves")
    return _climb(_numbered(leaves), partial(_one_root)).select("row.*", "top.subroot", "top.root", "siblings")
