"""Exact near-duplicate vectors by dual traversal of cover trees.

Vectors are dealt into cells around a few pivots and the cells into blocks of
bounded size. Each block gets a cover tree: nested levels with halving radii,
where every node knows how far its farthest vector lies. Two trees are walked
together: a pair of nodes too far apart for any link is left, a pair so close
that all their vectors are linked is taken whole, and the rest are opened.

Every block may have to meet every other one. So blocks travel in groups and meet in
rounds, for each of which a tree is copied only a few times: the disk that this takes
grows with the vectors, not with their square.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.llm.common import Forest, batch_of, components, written

BLOCK = 4096
MAX_PIVOTS = 256
#: Trees that travel together take about so much memory; two such groups meet in one task.
GROUP_BYTES = 16 << 20
#: Fewer vectors than fill so many groups are still dealt into them, to share the work.
MIN_GROUPS = 8
#: How often a tree may be copied at a time.
COPIES = 2
#: Below the root, which covers the sphere, levels begin where nodes are small enough to be ruled out.
RADII = (0.5, 0.25, 0.125, 0.0625)
#: Far above the rounding of a distance; pairs within it of a bound are opened.
SLACK = 1e-9


def unit(vectors: list[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have a direction, and these at length 1 in double precision."""
    good, rows = [], []
    for i, v in enumerate(vectors):
        x = None if v is None else np.asarray(v, dtype=np.float64)
        if x is not None and len(x) and np.isfinite(x).all() and (top := np.abs(x).max()) > 0:
            x = x / top
            good.append(i)
            rows.append(x / np.linalg.norm(x))
    return np.array(good, dtype=np.int64), rows


def _cells(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """vec_id, the unit vector, its number of dimensions, its nearest pivot and the distance to it."""
    for batch in batches:
        good, rows = unit([None if v is None else [np.nan if x is None else x for x in v] for v in batch.column("embedding").to_pylist()])
        cell, away = [], []
        for x in rows:
            near = pivots.get(len(x))
            d = np.linalg.norm(near - x, axis=1) if near is not None else np.zeros(1)
            cell.append(int(d.argmin()))
            away.append(float(d.min()))
        ids = batch.column("vec_id").take(pa.array(good))
        yield batch_of(("vec_id", "vector", "dims", "cell", "away"), (
            ids, pa.array([x.tobytes() for x in rows], pa.binary()), pa.array([len(x) for x in rows], pa.int32()), pa.array(cell, pa.int32()), pa.array(away, pa.float64())))


class CoverTree:
    """Vectors in tree order; ``levels`` from the root's children to single vectors.

    A level has the first vector of each node, which is also its centre, its
    number of vectors, and its covering radius.
    """

    @classmethod
    def load(cls, saved: bytes) -> CoverTree:
        tree = cls.__new__(cls)
        tree.__dict__ = pickle.loads(saved)
        return tree

    def save(self) -> bytes:
        return pickle.dumps(self.__dict__)

    def __init__(self, x: np.ndarray, ids: np.ndarray) -> None:
        groups, marks = [np.arange(len(x))], []
        for radius in RADII:
            finer, starts, at = [], [], 0
            for members in groups:
                free, own = np.ones(len(members), bool), x[members]
                for begin in range(0, len(members), 256):
                    if not free[begin : begin + 256].any():
                        continue
                    near = own[begin : begin + 256] @ own.T >= 1 - radius * radius / 2  # of unit vectors
                    for i in np.flatnonzero(free[begin : begin + 256]):
                        if free[begin + i]:
                            mine = near[i] & free
                            mine[begin + i] = True
                            finer.append(members[mine])
                            starts.append(at)
                            at += len(finer[-1])
                            free[mine] = False
            groups = finer
            marks.append(np.array(starts))
        order = np.concatenate(groups)
        self.x, self.ids = x[order], ids[order]
        self.levels = []
        for first in (*marks, np.arange(len(x))):
            size = np.diff(np.append(first, len(x)))
            away = np.linalg.norm(self.x - np.repeat(self.x[first], size, axis=0), axis=1)
            self.levels.append((first, size, np.maximum.reduceat(away, first)))


def linked(a: CoverTree, b: CoverTree, cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Node pairs whose vectors are all linked: first and size in ``a``, first and size in ``b``. No link is in two of them."""
    reach = sqrt(2 - 2 * cosine)
    first_a, _, radius_a = a.levels[0]
    first_b, _, radius_b = b.levels[0]
    for begin in range(0, len(first_a), 1024):
        rows = slice(begin, begin + 1024)
        near = a.x[first_a[rows]] @ b.x[first_b].T
        bound = lambda radii: 1 - (reach + 1e-7 + radii) ** 2 / 2  # from distances to products of unit vectors
        i, j = np.nonzero(near >= bound(np.minimum(radius_a[rows, None] + radius_b.max(), 2 - reach)))
        close = near[i, j] >= bound(np.minimum(radius_a[rows][i] + radius_b[j], 2 - reach))
        i, j = i[close] + begin, j[close]
        for level in range(len(a.levels)):
            (fa, na, ra), (fb, nb, rb) = a.levels[level], b.levels[level]
            keep_i, keep_j = [], []
            for s in range(0, len(i), 200_000):
                p, q = i[s : s + 200_000], j[s : s + 200_000]
                u, v = a.x[fa[p]], b.x[fb[q]]
                if level == len(a.levels) - 1:
                    near = np.einsum("ij,ij->i", u, v) >= cosine
                    yield fa[p[near]], na[p[near]], fb[q[near]], nb[q[near]]
                    continue
                d, r = np.linalg.norm(u - v, axis=1), ra[p] + rb[q]
                whole = d + r <= reach - SLACK
                yield fa[p[whole]], na[p[whole]], fb[q[whole]], nb[q[whole]]
                go = ~whole & (d - r <= reach + SLACK)
                keep_i.append(p[go])
                keep_j.append(q[go])
            if level == len(a.levels) - 1 or not keep_i:
                break
            p, q = np.concatenate(keep_i), np.concatenate(keep_j)
            # Open both nodes: their children are the next level's nodes between their bounds.
            below_a, below_b = a.levels[level + 1][0], b.levels[level + 1][0]
            lo_a, hi_a = np.searchsorted(below_a, fa[p]), np.searchsorted(below_a, fa[p] + na[p])
            lo_b, hi_b = np.searchsorted(below_b, fb[q]), np.searchsorted(below_b, fb[q] + nb[q])
            wide = hi_b - lo_b
            n = (hi_a - lo_a) * wide
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wide = np.repeat(wide, n)
            i, j = np.repeat(lo_a, n) + at // np.maximum(wide, 1), np.repeat(lo_b, n) + at % np.maximum(wide, 1)


def _tree(key: tuple, rows: pa.Table) -> pa.Table:
    """A block's tree; ``key`` names the block."""
    rows = rows.sort_by("vec_id")
    x = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float64).reshape(rows.num_rows, -1)
    tree = CoverTree(x, rows["vec_id"].to_numpy())
    return pa.table({"block": [key[0].as_py()], "dims": pa.array([key[1].as_py()], pa.int32()), "cell": pa.array([key[2].as_py()], pa.int32()), "tree": [tree.save()]})


def _search(a: CoverTree, b: CoverTree, cosine: float) -> pa.Table:
    """Links between two blocks, or within one: each vector's number of them, and a star for each group."""
    same = a is b
    ids = [a.ids] if same else [a.ids, b.ids]
    forest, counts = Forest(), [np.zeros(len(i) + 1, np.int64) for i in ids]
    for fa, na, fb, nb in linked(a, b, cosine):
        np.add.at(counts[0], fa, nb)
        np.add.at(counts[0], fa + na, -nb)
        if not same:
            np.add.at(counts[1], fb, na)
            np.add.at(counts[1], fb + nb, -na)
        for f, n, g, m in zip(fa.tolist(), na.tolist(), fb.tolist(), nb.tolist(), strict=True):
            if same and f > g:
                continue
            hub = int(a.ids[f])
            if n > 1:
                for x in a.ids[f + 1 : f + n].tolist():
                    forest.union(hub, x)
            for x in b.ids[g : g + m].tolist():
                forest.union(hub, x)
    totals = [np.cumsum(c[:-1]) - same for c in counts]
    who, n = np.concatenate(ids), np.concatenate(totals)
    root = np.array([forest.find(int(x)) for x in who], dtype=np.int64)
    some = n > 0
    return pa.table({"vec_id": who[some], "n": n[some], "root": root[some]})


def _meet(rows: pa.Table, near: set[tuple[int, int, int]], cosine: float) -> pa.Table:
    """Links between the blocks of two groups, or of one, as far as their cells (dims, cell, other) are ``near``."""
    trees = [CoverTree.load(tree.as_py()) for tree in rows["tree"]]
    dims, cell, group = (rows[c].to_pylist() for c in ("dims", "cell", "group"))
    one = len(set(group)) == 1
    found = [
        _search(trees[i], trees[j], cosine) for i in range(len(trees)) for j in range(i, len(trees))
        if (one or group[i] != group[j]) and (dims[i], cell[i], cell[j]) in near
    ]
    return pa.concat_tables(found) if found else pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "n", "root")})


def meetings(trees: DataFrame, number: int, rounds: int) -> DataFrame:
    """``trees`` (dims, cell, group, groups, tree) once for each pair of groups, ``a`` and ``b``, that they are part of in a round.

    Groups meet in the round that their numbers add up to, but for multiples of ``rounds``.
    """
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("groups").cast("long") - 1), lambda other: (other + F.col("group")) % rounds == number)
    return trees.select("dims", "cell", "group", "tree", F.explode(others).alias("other")).withColumns({"a": F.least("group", "other"), "b": F.greatest("group", "other")})


def near_vectors(vectors: DataFrame, cosine: float = 0.9, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every id in ``vectors`` (vec_id, embedding).

    Links all pairs with a cosine of at least ``cosine``; ``component_id`` is
    the smallest id reachable over links. Vectors that are null, empty, zero or
    not finite link with nothing, nor do those of different lengths with each
    other. A repeated id counts once, with its smallest vector; rows without an
    id are left out.
    """
    single = written(vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    total = single.count()
    sample = single.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, ceil(total / block) + 1)).toArrow()  # at most MAX_PIVOTS rows
    _, rows = unit(sample["embedding"].to_pylist()) if total else (None, [])
    pivots = {n: np.array([x for x in rows if len(x) == n]) for n in {len(x) for x in rows}}
    dealt = written(single.mapInArrow(partial(_cells, pivots=pivots), "vec_id long, vector binary, dims int, cell int, away double"), "cells")
    # One row for each dimension and pivot. A dimension that no pivot has is one cell.
    cells = dealt.groupBy("dims", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("reach")).orderBy("dims", "cell").collect()
    far, partners = sqrt(2 - 2 * cosine) + SLACK, set()
    for a in cells:
        for b in cells:
            if a["dims"] == b["dims"]:
                own = pivots.get(a["dims"])
                apart = np.linalg.norm(own[a["cell"]] - own[b["cell"]]) if own is not None else 0.0
                if own is None or apart - a["reach"] - b["reach"] <= far:
                    partners.add((a["dims"], a["cell"], b["cell"]))  # at most MAX_PIVOTS squared a dimension
    spark = vectors.sparkSession
    sizes, blocks = [], {}
    for c in cells:
        sizes.append((c["dims"], c["cell"], ceil(c["n"] / block), blocks.get(c["dims"], 0)))
        blocks[c["dims"]] = sizes[-1][3] + sizes[-1][2]
    groups_of = {dims: max(min(n, MIN_GROUPS), ceil(n * block * dims * 8 / GROUP_BYTES)) for dims, n in blocks.items()}
    sized = spark.createDataFrame([(*x, groups_of[x[0]]) for x in sizes], "dims int, cell int, blocks int, before int, groups int")
    in_blocks = dealt.join(F.broadcast(sized), ["dims", "cell"]).withColumn("block", F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("blocks")))  # a row a cell
    trees = written(
        in_blocks.select("block", "dims", "cell", "vec_id", "vector").groupBy("block", "dims", "cell").applyInArrow(_tree, "block long, dims int, cell int, tree binary"), "trees")
    placed = trees.join(F.broadcast(sized.select("dims", "cell", "groups")), ["dims", "cell"]).withColumn("group", F.col("block") % F.col("groups"))
    rounds = ceil(max(groups_of.values(), default=0) / COPIES)

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        return _meet(rows, partners, cosine)

    found = spark.createDataFrame([], "vec_id long, n long, root long")
    for number in range(rounds):
        found = found.union(written(meetings(placed, number, rounds).groupBy("dims", "a", "b").applyInArrow(search, "vec_id long, n long, root long"), "near"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        single.select("vec_id").join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
