"""Space-time scan: short surges of trips beyond what the place and the dates explain.

Trips are first counted per map cell and date, so what is left is bounded by the
study area and the number of dates. Blocks of first dates are scanned side by side:
sums over squares come from two-dimensional prefix sums, sums over dates from running
ones. Each block offers its best windows, and the best of all are taken in turn.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First dates that one task scans, not fewer than the longest window has dates.
DATES = 16
#: Windows that a block offers each time.
OFFERED = 5000
ORDER = ("size", "days", "cell_x", "cell_y", "first_day")
FOUND = "first_day int, days int, cell_x long, cell_y long, size int, trips long, expected double, score double, last boolean"


@dataclass(frozen=True)
class Backdrop:
    """What windows are held against: all trips by map cell (from the least cell on) and by date."""

    cell_x: int
    cell_y: int
    cells: np.ndarray
    first_day: int
    dates: np.ndarray


def _square_sums(grid: np.ndarray, size: int) -> np.ndarray:
    """Sums over all size by size squares of the last two axes."""
    p = np.zeros((*grid.shape[:-2], grid.shape[-2] + 1, grid.shape[-1] + 1), np.int64)
    p[..., 1:, 1:] = grid.cumsum(axis=-2).cumsum(axis=-1)
    return p[..., size:, size:] - p[..., :-size, size:] - p[..., size:, :-size] + p[..., :-size, :-size]


def scan(counts: np.ndarray, first: int, behind: Backdrop, longest: int, taken: list[tuple[int, ...]], most: int) -> dict[str, np.ndarray]:
    """The ``most`` best windows that begin on the first ``DATES`` dates of ``counts`` (date, x, y) and touch none in ``taken``."""
    total, parts, floor = int(behind.dates.sum()), [], 0.0
    for size in range(1, min(counts.shape[1:]) + 1):
        usual = _square_sums(behind.cells, size)
        running = np.concatenate([np.zeros((1, *usual.shape), np.int64), _square_sums(counts, size).cumsum(axis=0)])
        for days in range(1, longest + 1):
            starts = min(DATES, len(running) - days)
            if starts < 1:
                break
            c = running[days : days + starts] - running[:starts]
            on_dates = np.array([behind.dates[first + i - behind.first_day :][:days].sum() for i in range(starts)])
            e = usual * (on_dates / total)[:, None, None]
            with np.errstate(divide="ignore", invalid="ignore"):
                score = np.where(c > e, c * np.log(c / e) + np.where(c < total, (total - c) * np.log((total - c) / (total - e)), 0.0), 0.0)
            for day, length, x, y, side, *_ in taken:
                at = (day - first, x - behind.cell_x, y - behind.cell_y)
                score[tuple(slice(max(0, a - own + 1), max(0, a + other)) for a, own, other in zip(at, (days, size, size), (length, side, side), strict=True))] = 0.0
            day, x, y = np.nonzero(score > floor)
            if len(day):
                s = score[day, x, y]
                parts.append(np.stack([-np.round(s, 9), np.full(len(s), size), np.full(len(s), days), x + behind.cell_x, y + behind.cell_y, day + first, c[day, x, y], e[day, x, y], s]))
            if sum(p.shape[1] for p in parts) > 20 * most:  # worse ones than so many cannot be offered
                parts = [np.concatenate(parts, axis=1)]
                floor = max(0.0, np.partition(parts[0][8], -most)[-most] - 1e-8)
                parts[0] = parts[0][:, parts[0][8] > floor]
    rows = np.concatenate([np.zeros((9, 0)), *parts], axis=1)
    order = np.lexsort(rows[5::-1])[:most]
    last = np.zeros(len(order), bool)
    if len(order) < rows.shape[1] or floor > 0:
        last[-1:] = True
    _, size, days, x, y, day, c, e, s = rows[:, order]
    return {"first_day": day, "days": days, "cell_x": x, "cell_y": y, "size": size, "trips": c, "expected": e, "score": s, "last": last}


def _touch(a: tuple[int, ...], b: tuple[int, ...]) -> bool:
    (da, na, xa, ya, sa, *_), (db, nb, xb, yb, sb, *_) = a, b
    return da < db + nb and db < da + na and xa < xb + sb and xb < xa + sa and ya < yb + sb and yb < ya + sa


def demand_surges(cells: DataFrame, most: int = 50, longest: int = 14) -> DataFrame:
    """The ``most`` strongest surges among ``cells`` (cell_x, cell_y, day), one row a trip.

    A window is a square of cells over 1 to ``longest`` dates. Its trips are
    expected to be those of its square, spread over dates like all trips; the score is
    the log-likelihood ratio of a higher rate inside against one rate everywhere.
    Windows share no cell on any date. Of equal scores the smallest, shortest, most
    western, southern and earliest window comes first.
    """
    spark = cells.sparkSession
    counts = cells.groupBy("cell_x", "cell_y", F.unix_date("day").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    place = counts.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("n")).toArrow()  # the cells of the study area
    dates = counts.groupBy("day").agg(F.sum("n").alias("n")).toArrow()  # one row a date
    schema = "rank int, first_day date, days int, cell_x long, cell_y long, size int, trips long, expected double, score double"
    if not place.num_rows:
        return spark.createDataFrame([], schema)
    x, y, day = (c.to_numpy() for c in (place["cell_x"], place["cell_y"], dates["day"]))
    usual, on = np.zeros((np.ptp(x) + 1, np.ptp(y) + 1), np.int64), np.zeros(np.ptp(day) + 1, np.int64)
    usual[x - x.min(), y - y.min()] = place["n"].to_numpy()
    on[day - day.min()] = dates["n"].to_numpy()
    behind = Backdrop(int(x.min()), int(y.min()), usual, int(day.min()), on)
    final = behind.first_day + len(on)
    taken: list[tuple[int, ...]] = []

    def search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        first = max(behind.first_day, key[0].as_py() * DATES)
        begin = key[0].as_py() * DATES
        grid = np.zeros((min(begin + DATES + longest - 1, final) - begin, *usual.shape), np.int64)
        grid[rows["day"].to_numpy() - begin, rows["cell_x"].to_numpy() - behind.cell_x, rows["cell_y"].to_numpy() - behind.cell_y] = rows["n"].to_numpy()
        found = scan(grid[first - begin :], first, behind, longest, taken, OFFERED)
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
        return pa.table({name: pa.array(v).cast(kind) for (name, v), kind in zip(found.items(), kinds, strict=True)})

    own = F.floor(F.col("day") / DATES).cast("int")
    before = F.floor((F.col("day") - longest + 1) / DATES).cast("int")  # windows that begin there may reach this date
    dealt = counts.withColumn("block", F.explode(F.array_distinct(F.array(own, before))))
    while len(taken) < most:
        # Up to OFFERED rows a block, of which the best come here.
        rows = dealt.groupBy("block").applyInArrow(search, FOUND).orderBy(F.round("score", 9).desc(), *ORDER).limit(4 * OFFERED).collect()
        for row in rows:
            window = tuple(row)[:-1]
            if len(taken) < most and not any(_touch(window, t) for t in taken):
                taken.append(window)
            if row["last"]:  # windows not offered may come next
                break
        else:
            if len(rows) < 4 * OFFERED:
                break
    ranked = spark.createDataFrame([(i, *t) for i, t in enumerate(taken, 1)], schema.replace("first_day date", "first_day int"))
    return ranked.withColumn("first_day", F.date_from_unix_date("first_day"))
