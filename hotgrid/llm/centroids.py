"""K-means in exact whole numbers, over zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve and packed into blocks, each with the
box that its vectors lie in. A centroid that another one beats everywhere in the
box cannot be the nearest of any vector there, so only the others are compared
with the block's vectors. Each pass sends one row of sums per task and centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.llm.common import batch_of, written

#: Vectors in a block.
BLOCK = 512
#: Largest whole number of a component, so that a squared distance of 64 components fits 64 bits.
LIMIT = 1 << 27
#: Bits of the curve per dimension; it only decides how tight the boxes are.
BITS = 4


def hilbert_keys(x: np.ndarray) -> np.ndarray:
    """Places along a Hilbert curve of points with components 0 to 2 ** BITS - 1, as bytes in order."""
    x = x.T.astype(np.uint8)  # one row per dimension
    top = 1 << (BITS - 1)
    q = top
    while q > 1:  # undo the turns that each finer cube makes
        low = np.uint8(q - 1)
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low).astype(np.uint8)
            x[0] ^= np.where(flip, low, swap).astype(np.uint8)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    turn, q = np.zeros(x.shape[1], np.uint8), top
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0).astype(np.uint8)
        q >>= 1
    x ^= turn
    planes = [(x >> b) & 1 for b in range(BITS - 1, -1, -1)]
    return np.packbits(np.concatenate(planes), axis=0).T


def _whole(batches: Iterator[pa.RecordBatch], dims: int, scale: float) -> Iterator[pa.RecordBatch]:
    """id and the whole numbers of each vector that can be used."""
    for batch in batches:
        lists = batch.column("vector")
        good = np.flatnonzero(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == dims)
        x = lists.take(pa.array(good)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)  # null as NaN
        with np.errstate(invalid="ignore", over="ignore"):
            x = np.floor(scale * x)
            fine = (np.abs(x) <= LIMIT).all(axis=1)
        yield batch_of(("id", "whole"), (batch.column("id").take(pa.array(good[fine])), pa.array([v.tobytes() for v in x[fine].astype(np.int32)], pa.binary())))


def _on_curve(batches: Iterator[pa.RecordBatch], low: np.ndarray, high: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = np.frombuffer(b"".join(batch.column("whole").to_pylist()), np.int32).reshape(-1, len(low)).astype(np.int64)
        cube = ((x - low) << BITS) // (high - low + 1)
        yield batch_of(("id", "whole", "place"), (*batch.columns, pa.array([k.tobytes() for k in hilbert_keys(cube)], pa.binary())))


def _packed(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK):
            part = batch.slice(i, BLOCK)
            x = np.frombuffer(b"".join(part.column("whole").to_pylist()), np.int32).reshape(-1, dims)
            cells = (x.min(axis=0).tobytes(), x.max(axis=0).tobytes(), x.tobytes())
            yield batch_of(("ids", "low", "high", "vectors"), (pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())), *(pa.array([c], pa.binary()) for c in cells)))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box.

    The one with the smallest largest distance to the box is held against all
    others: how much farther it is than another one is linear in the point, so
    it is greatest in the corner that each component picks by itself.
    """
    widest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    best = centroids[(widest**2).sum(axis=1).argmin()]
    slope = 2 * (centroids - best)
    farther = (best**2).sum() - (centroids**2).sum(axis=1) + np.maximum(slope * low, slope * high).sum(axis=1)
    return np.flatnonzero(farther >= 0)


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """ids, vectors, number of the nearest centroid and squared distance to it, block by block."""
    read = lambda data: np.frombuffer(data, np.int32).reshape(-1, centroids.shape[1]).astype(np.int64)
    for i in range(batch.num_rows):
        x = read(batch.column("vectors")[i].as_py())
        near = candidates(read(batch.column("low")[i].as_py())[0], read(batch.column("high")[i].as_py())[0], centroids)
        away = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids[near]])
        first = away.argmin(axis=0)  # of equal ones the first
        yield batch.column("ids")[i].values, x, near[first], away[first, np.arange(len(x))]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
    for batch in batches:
        for _, x, cluster, _ in _nearest(batch, centroids):
            for c in np.unique(cluster):
                total[c] += x[cluster == c].sum(axis=0)
                n[c] += (cluster == c).sum()
    used = np.flatnonzero(n)
    yield batch_of(("cluster", "n", "total"), (pa.array(used.astype(np.int32)), pa.array(n[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))))


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, _, cluster, away in _nearest(batch, centroids):
            yield batch_of(("id", "cluster", "distance"), (ids, pa.array(cluster.astype(np.int32)), pa.array(away)))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    sums = blocks.mapInArrow(partial(_sums, centroids=centroids), "cluster int, n long, total array<long>")
    exact = [F.sum(F.get("total", i).cast("decimal(38,0)")).alias(f"t{i}") for i in range(centroids.shape[1])]
    centroids = centroids.copy()
    for row in sums.groupBy("cluster").agg(F.sum("n"), *exact).collect():  # one row a centroid
        cluster, n, *total = row
        centroids[cluster] = [int(t) // n for t in total]
    return centroids


def cluster_vectors(vectors: DataFrame, first: Column, k: int = 8, passes: int = 10, dims: int = 64, scale: float = 1024) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of ``vectors`` (id, vector), and the ``k`` centroids.

    Components become the whole numbers floor(``scale`` * x). The vectors with
    the smallest ``first``, a column over ``id``, are the first centroids, and
    after ``passes`` moves every vector is assigned to the nearest (the smaller
    number if several are), with the squared distance to it.

    Left out are vectors that are null, have another length than ``dims`` or a
    component that is null, not finite or beyond ``LIMIT`` as a whole number.
    Repeated rows count as often as they stand there. Fewer than ``k`` vectors
    are a centroid each; without any the result is empty.
    """
    table = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector"))
    whole = written(table.mapInArrow(partial(_whole, dims=dims, scale=scale), "id long, whole binary"), "whole")
    begin = whole.orderBy(first, "whole").limit(k).collect()  # k rows
    if not begin:
        return whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dims), np.int64)
    centroids = np.array([np.frombuffer(row["whole"], np.int32) for row in begin], np.int64)

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("whole").to_pylist()), np.int32).reshape(-1, dims)
            if len(x):
                yield batch_of(("dim", "low", "high"), (pa.array(np.arange(dims, dtype=np.int32)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))))

    box = whole.mapInArrow(bounds, "dim int, low int, high int").groupBy("dim").agg(F.min("low"), F.max("high")).orderBy("dim").collect()  # one row a dimension
    low, high = (np.array([row[i] for row in box], np.int64) for i in (1, 2))
    placed = whole.mapInArrow(partial(_on_curve, low=low, high=high), "id long, whole binary, place binary")
    along = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "whole")
    blocks = written(along.mapInArrow(partial(_packed, dims=dims), "ids array<long>, low binary, high binary, vectors binary"), "blocks")
    for _ in range(passes):
        centroids = _moved(blocks, centroids)
    return blocks.mapInArrow(partial(_assigned, centroids=centroids), "id long, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with the distances summed over each row's cluster and over all rows."""
    assigned = written(assigned, "assigned")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    both = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(both), "cluster")  # one row a centroid
