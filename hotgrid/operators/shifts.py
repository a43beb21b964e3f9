"""Lasting changes of demand: the cheapest cut of a weekly series into segments of one level each."""

from __future__ import annotations

from collections.abc import Sequence
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.scoring import attach_one_row


def level_segments(series: Sequence[int]) -> list[tuple[int, int]]:
    """(start, end) of the segments of ``series`` with the least total cost.

    A segment costs twice its negative Poisson log-likelihood at its own mean, and a
    penalty that grows with how much successive values differ beyond Poisson noise.
    Of equally cheap cuts (to a billionth) the one with the fewest segments, then with
    the earliest first cut, second cut and so on.
    """
    n, running = len(series), [0]
    for y in series:
        running.append(running[-1] + y)
    pairs = [(a - b) ** 2 / (a + b) for a, b in zip(series, series[1:], strict=False) if a + b]
    penalty = 3 * max(1.0, sum(pairs) / len(pairs) if pairs else 1.0) * log(max(n, 1))
    best: list[tuple[float, int, int]] = [(0.0, 0, n)] * (n + 1)  # cost, segments and first end, from each start to the end
    for start in range(n - 1, -1, -1):
        found = None
        for end in range(start + 1, n + 1):
            total = running[end] - running[start]
            rest, parts, _ = best[end]
            cost = penalty + rest + (2 * total * log((end - start) / total) if total else 0.0)
            near = found is not None and abs(cost - found[0]) <= 1e-9 * max(1.0, abs(found[0]))
            if found is None or (parts + 1 < found[1] if near else cost < found[0]):
                found = (cost, parts + 1, end)
        best[start] = found
    cuts, at = [], 0
    while at < n:
        cuts.append((at, best[at][2]))
        at = best[at][2]
    return cuts


def _segments(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    series = rows.sort_by("week")["trips"].to_pylist()
    cuts = level_segments(series)
    level = [sum(series[a:b]) / (b - a) for a, b in cuts]
    change = [None, *(b / a - 1 if a else None for a, b in zip(level, level[1:], strict=False))]
    return pa.table({
        "zone_id": pa.array([key[0].as_py()] * len(cuts), pa.int32()), "start": pa.array([a for a, _ in cuts], pa.int32()), "weeks": pa.array([b - a for a, b in cuts], pa.int32()),
        "weekly_trips": pa.array(level, pa.float64()), "change": pa.array(change[: len(cuts)], pa.float64()),
    })


def demand_shifts(trips: DataFrame) -> DataFrame:
    """Segments of constant demand for each zone of ``trips`` (zone_id, day), one row a trip.

    Looks at the weeks from Monday to Sunday that lie wholly within the first to last
    day; a week without trips counts as 0. Returns zone_id, first_week (its Monday),
    weeks, weekly_trips and change, against the segment before. Trips are counted first,
    so a task gets one number for each week of a zone.
    """
    monday = F.date_trunc("week", F.col("day")).cast("date")
    counts = trips.groupBy("zone_id", monday.alias("monday")).agg(F.count(F.lit(1)).alias("trips"))
    first = F.next_day(F.date_sub(F.min("day"), 1), "Mon")
    span = trips.agg(first.alias("_first"), F.floor((F.datediff(F.max("day"), first) + 1) / 7).cast("int").alias("_weeks"))
    weeks = attach_one_row(counts.select("zone_id").distinct(), span).where("_weeks > 0").select(
        "zone_id", "_first", F.explode(F.sequence(F.lit(0), F.col("_weeks") - 1)).alias("week"))
    filled = weeks.withColumn("monday", F.date_add("_first", F.col("week") * 7)).join(counts, ["zone_id", "monday"], "left").fillna(0, ["trips"])
    cut = filled.select("zone_id", "week", "trips").groupBy("zone_id").applyInArrow(_segments, "zone_id int, start int, weeks int, weekly_trips double, change double")
    return attach_one_row(cut, span).select("zone_id", F.date_add("_first", F.col("start") * 7).alias("first_week"), "weeks", "weekly_trips", "change")
