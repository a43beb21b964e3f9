"""Clusters of trips that end close together, whatever their shape and number.

A trip with enough others within reach is a core trip; core trips within reach of each
other share a cluster, and all trips within reach of one belong to it. Positions are
whole millionths of a degree, so distances are exact, and trips at one position are
counted before anything else. Space is cut into tiles that also get what lies within
reach of their borders, and each tile is searched on its own; only the links between
small squares of core trips, few whatever the number of trips, are followed across tiles.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.spatial import connected_components
from hotgrid.session import fresh_dir, written_once

UNIT = 1_000_000
#: Width of a tile, as a multiple of the reach.
TILE = 8
#: Squares a reach is cut into, coarse ones first, to tell how much is near without looking at each position.
FINENESS = (12, 60)


def within_reach(qx: np.ndarray, qy: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray, reach: int) -> np.ndarray:
    """For each position (``qx``, ``qy``) the weight of those in (``x``, ``y``) at most ``reach`` away.

    Goes row by row: a circle covers one stretch of each, whose weight is the difference
    of two running sums. So the work for a position is bounded by the number of rows.
    """
    half = np.array([isqrt(reach * reach - d * d) for d in range(reach + 1)])
    order, asked = np.lexsort((x, y)), np.argsort(qy, kind="stable")
    x, y, weight = x[order], y[order], weight[order]
    ax, ay, total = qx[asked], qy[asked], np.zeros(len(qx), np.int64)
    rows, begins = np.unique(y, return_index=True)
    ends = np.append(begins[1:], len(y))
    low, high = np.searchsorted(ay, rows - reach), np.searchsorted(ay, rows + reach, "right")
    for row, begin, end, a, b in zip(rows, begins, ends, low, high, strict=True):
        if a < b:
            wide, run = half[np.abs(ay[a:b] - row)], np.concatenate([[0], np.cumsum(weight[begin:end])])
            xs = x[begin:end]
            total[a:b] += run[np.searchsorted(xs, ax[a:b] + wide, "right")] - run[np.searchsorted(xs, ax[a:b] - wide)]
    out = np.empty_like(total)
    out[asked] = total
    return out


def _bounds(qx: np.ndarray, qy: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray, reach: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and the most weight that can be within reach of each (``qx``, ``qy``), by the squares of ``side`` they are in."""
    left, low = min(x.min(), qx.min()) // side, min(y.min(), qy.min()) // side
    wide, high = max(x.max(), qx.max()) // side - left + 1, max(y.max(), qy.max()) // side - low + 1
    held = np.bincount((y // side - low) * wide + x // side - left, weight, wide * high).reshape(high, wide)
    run = np.concatenate([np.zeros((high, 1)), held.cumsum(1)], axis=1)
    asked, which = np.unique((qy // side - low) * wide + qx // side - left, return_inverse=True)
    row, column = asked // wide, asked % wide
    least, most = np.zeros(len(asked)), np.zeros(len(asked))
    for d in range(-(reach // side) - 1, reach // side + 2):
        at = np.flatnonzero((row + d >= 0) & (row + d < high))
        # Positions of two squares differ by less than one side more, and by more than one side less, than the squares do.
        far, close = (abs(d) + 1) * side - 1, max(0, (abs(d) - 1) * side + 1)
        for total, apart, half in ((least, far, lambda r: (r + 1) // side - 1), (most, close, lambda r: (r - 1) // side + 1)):
            if apart <= reach and (h := half(isqrt(reach * reach - apart * apart))) >= 0:
                total[at] += run[row[at] + d, np.minimum(column[at] + h + 1, wide)] - run[row[at] + d, np.maximum(column[at] - h, 0)]
    return least[which], most[which]


def has_near(qx: np.ndarray, qy: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray, reach: int, least: float) -> np.ndarray:
    """Whether each position (``qx``, ``qy``) has a weight of at least ``least`` of (``x``, ``y``) within reach.

    Whole squares of positions decide nearly all; only what they leave open is counted exactly.
    """
    found, open_ = np.zeros(len(qx), bool), np.arange(len(qx))
    for parts in FINENESS if len(x) else ():
        if len(open_):
            low, high = _bounds(qx[open_], qy[open_], x, y, weight, reach, max(1, reach // parts))
            found[open_[low >= least]] = True
            open_ = open_[(low < least) & (high >= least)]
    found[open_] = within_reach(qx[open_], qy[open_], x, y, weight, reach) >= least
    return found


def any_near(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, reach: int) -> bool:
    """Whether a position of the first set is within reach of one of the second; all lie in two small squares."""
    at = 0
    for _ in range(2):  # going to and fro between the nearest ones mostly shows it
        to = np.argmin((bx - ax[at]) ** 2 + (by - ay[at]) ** 2)
        at = np.argmin((ax - bx[to]) ** 2 + (ay - by[to]) ** 2)
        if (ax[at] - bx[to]) ** 2 + (ay[at] - by[to]) ** 2 <= reach * reach:
            return True
    beside = lambda x, y, ox, oy: (x >= ox.min() - reach) & (x <= ox.max() + reach) & (y >= oy.min() - reach) & (y <= oy.max() + reach)
    a, b = beside(ax, ay, bx, by), beside(bx, by, ax, ay)
    return bool(a.any() and b.any() and has_near(ax[a], ay[a], bx[b], by[b], np.ones(b.sum(), np.int64), reach, 1).any())


def _in_tiles(places: DataFrame, width: int, border: int) -> DataFrame:
    """``places`` (x, y) once for each tile that they are in or within ``border`` of."""
    touching = lambda c: F.explode(F.array_distinct(F.array(*(F.floor((F.col(c) + d) / width).cast("long") for d in (-border, 0, border)))))
    return places.withColumn("_tx", touching("x")).withColumn("_ty", touching("y"))


def _own(table: pa.Table, width: int) -> np.ndarray:
    return (table["x"].to_numpy() // width == table["_tx"].to_numpy()) & (table["y"].to_numpy() // width == table["_ty"].to_numpy())


def density_clusters(trips: DataFrame, reach: float = 0.001, one_in: int = 1000) -> DataFrame:
    """Clusters of ``trips`` (trip_id, lon, lat, passengers) with cores that have at least one in ``one_in`` trips within ``reach`` degrees.

    Returns cluster_id (the least trip_id of its core trips), core_trips, trips,
    passengers, and center_lon and center_lat, the mean position of the core trips.
    A trip near two clusters counts in both.
    """
    far = round(reach * UNIT)
    width, side = TILE * far, isqrt(far * far // 2)  # all positions in a square of ``side`` are within reach of each other
    whole = lambda c: F.round(F.round(c, 6) * UNIT).cast("long")
    places = trips.groupBy(whole("lon").alias("x"), whole("lat").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("passengers"), F.lit(0)).cast("long").alias("passengers"), F.min("trip_id").alias("first"),
        F.sum("lon").alias("lon"), F.sum("lat").alias("lat"),
    )
    known = written_once(places, "places")
    total = known.agg(F.sum("n")).first()[0] or 0

    def only_cores(table: pa.Table) -> pa.Table:
        x, y, own = table["x"].to_numpy(), table["y"].to_numpy(), _own(table, width)
        own[own] = has_near(x[own], y[own], x, y, table["n"].to_numpy(), far, -(-total // one_in))
        return table.filter(pa.array(own)).drop_columns(["_tx", "_ty"])

    found = _in_tiles(known.drop("passengers"), width, far).groupBy("_tx", "_ty").applyInArrow(
        only_cores, "x long, y long, n long, first long, lon double, lat double")
    square: Column = F.struct(F.floor(F.col("x") / side).cast("long").alias("sx"), F.floor(F.col("y") / side).cast("long").alias("sy"))
    cores = written_once(found, "core_places").withColumn("square", square)

    def link(table: pa.Table) -> pa.Table:
        """Pairs of squares, the first one in this tile, with core trips within reach of each other."""
        x, y, own = table["x"].to_numpy(), table["y"].to_numpy(), _own(table, TILE * side)
        names, which, sizes = np.unique(np.stack([x // side, y // side]), axis=1, return_inverse=True, return_counts=True)
        members, found = np.split(np.argsort(which.ravel(), kind="stable"), np.cumsum(sizes)[:-1]), []
        for i, mine in enumerate(members):
            if own[mine[0]]:
                for j in np.flatnonzero((np.abs(names - names[:, [i]]) <= 2).all(axis=0)):
                    other = members[j]
                    if i != j and any_near(x[mine], y[mine], x[other], y[other], far):
                        found.append((*names[:, i], *names[:, j]))
        return pa.table(dict(zip(("ax", "ay", "bx", "by"), np.array(found, np.int64).reshape(-1, 4).T, strict=True)))

    pairs = _in_tiles(cores.select("x", "y"), TILE * side, 2 * side).groupBy("_tx", "_ty").applyInArrow(link, "ax long, ay long, bx long, by long")
    name = lambda a: F.struct(F.col(f"{a}x").alias("sx"), F.col(f"{a}y").alias("sy"))
    links = written_once(pairs.select(name("a").alias("src"), name("b").alias("dst")), "links")
    groups = connected_components(cores.select(F.col("square").alias("id")).distinct(), links, fresh_dir(trips.sparkSession, "components"))
    placed = cores.join(groups, F.col("square") == F.col("id"))
    sums = placed.groupBy("label").agg(
        F.min("first").alias("cluster_id"), F.sum("n").alias("core_trips"),
        (F.sum("lon") / F.sum("n")).alias("center_lon"), (F.sum("lat") / F.sum("n")).alias("center_lat"),
    )

    def join(around: pa.Table, centres: pa.Table) -> pa.Table:
        """Trips and passengers of this tile within reach of each cluster's core trips."""
        x, y = around["x"].to_numpy(), around["y"].to_numpy()
        cx, cy, label = centres["x"].to_numpy(), centres["y"].to_numpy(), centres["cluster_id"].to_numpy()
        rows = []
        for cluster in np.unique(label) if len(x) else ():
            mine = label == cluster
            near = has_near(x, y, cx[mine], cy[mine], np.ones(mine.sum(), np.int64), far, 1)
            rows.append((cluster, around["n"].to_numpy()[near].sum(), around["passengers"].to_numpy()[near].sum()))
        return pa.table(dict(zip(("cluster_id", "trips", "passengers"), np.array(rows, np.int64).reshape(-1, 3).T, strict=True)))

    named = written_once(placed.join(sums.select("label", "cluster_id"), "label").select("x", "y", "cluster_id"), "cores")
    tile = lambda c: F.floor(F.col(c) / width).cast("long")
    reached = (
        known.select("x", "y", "n", "passengers", tile("x").alias("_tx"), tile("y").alias("_ty")).groupBy("_tx", "_ty")
        .cogroup(_in_tiles(named, width, far).groupBy("_tx", "_ty")).applyInArrow(join, "cluster_id long, trips long, passengers long")
        .groupBy("cluster_id").agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
    )
    return sums.join(reached, "cluster_id").select("cluster_id", "core_trips", "trips", "passengers", "center_lon", "center_lat")
