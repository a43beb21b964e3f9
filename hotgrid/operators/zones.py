"""Taxi zones: point-in-rectangle assignment and zone-level reports.

Containment is a range join. It is made an equi-join by cutting the plane
into square buckets: each zone rectangle is listed under every bucket it
touches, as one array per bucket sorted by zone_id, and each point looks
up the array of its own bucket and takes the first rectangle that holds
it. Every point row meets exactly one bucket row, so the join neither
drops nor repeats trips, and no aggregation is needed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.scoring import attach_one_row

BUCKET_DEG = 0.01


def _bucket(v: Column) -> Column:
    return F.floor(v / F.lit(BUCKET_DEG)).cast("long")


def zone_buckets(zones: DataFrame) -> DataFrame:
    """One row per bucket touched by a zone rectangle: (bx, by, rects sorted by zone_id)."""
    valid = zones.where(
        F.col("min_lon").isNotNull() & F.col("max_lon").isNotNull()
        & F.col("min_lat").isNotNull() & F.col("max_lat").isNotNull()
    )
    listed = (
        valid.withColumn("bx", F.explode(F.sequence(_bucket(F.col("min_lon")), _bucket(F.col("max_lon")))))
        .withColumn("by", F.explode(F.sequence(_bucket(F.col("min_lat")), _bucket(F.col("max_lat")))))
    )
    return listed.groupBy("bx", "by").agg(
        F.array_sort(F.collect_list(F.struct("zone_id", "min_lon", "max_lon", "min_lat", "max_lat"))).alias("rects")
    )


def assign_zone(points: DataFrame, zones: DataFrame, lon: str, lat: str, out: str = "zone_id") -> DataFrame:
    """Add ``out`` = least zone_id whose rectangle holds (lon, lat), bounds inclusive; null if none."""
    buckets = zone_buckets(zones)
    keyed = points.withColumns({"_bx": _bucket(F.col(lon)), "_by": _bucket(F.col(lat))})
    joined = keyed.join(
        buckets.withColumnRenamed("bx", "_bx").withColumnRenamed("by", "_by"), ["_bx", "_by"], "left"
    )
    x, y = F.col(lon), F.col(lat)
    holds = F.filter(
        "rects",
        lambda r: (r["min_lon"] <= x) & (x <= r["max_lon"]) & (r["min_lat"] <= y) & (y <= r["max_lat"]),
    )
    return joined.withColumn(out, F.try_element_at(holds, F.lit(1))["zone_id"]).drop("_bx", "_by", "rects")


def assign_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone of each drop-off by containment, beside the zone the meter reported."""
    rows = assign_zone(
        trips.select("trip_id", "received_at", "dropoff_lon", "dropoff_lat", "dropoff_zone_id"),
        zones, "dropoff_lon", "dropoff_lat",
    )
    agrees = F.when(F.col("zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull(),
                    F.col("zone_id") == F.col("dropoff_zone_id"))
    return rows.select("trip_id", "received_at", "zone_id", F.col("dropoff_zone_id").alias("reported_zone_id"),
                       agrees.alias("agrees"))


def zone_day_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily drop-off trips, passengers and revenue per reported zone, with zone names."""
    daily = (
        trips.where(F.col("dropoff_zone_id").isNotNull())
        .groupBy(F.col("dropoff_zone_id").alias("zone_id"), F.to_date("dropoff_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passengers"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return daily.join(zones.select("zone_id", "borough", "zone_name"), "zone_id", "left").select(
        "zone_id", "day", "borough", "zone_name", "trips", "passengers", "revenue"
    )


def od_zone_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination volumes and averages between reported zones."""
    return (
        trips.where(F.col("pickup_zone_id").isNotNull() & F.col("dropoff_zone_id").isNotNull())
        .groupBy("pickup_zone_id", "dropoff_zone_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passengers"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("total_amount").alias("avg_total"),
        )
    )


def airport_share_by_day(trips: DataFrame, zones: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Daily share of drop-offs in zones whose service_zone is exactly 'Airports'."""
    airports = zones.where(F.col("service_zone") == "Airports").select(F.col("zone_id").alias("dropoff_zone_id"),
                                                                      F.lit(True).alias("_airport"))
    day = F.to_date("dropoff_ts")
    rows = trips.where(day.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return (
        rows.join(airports, "dropoff_zone_id", "left")
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.coalesce("_airport", F.lit(False))).alias("airport_trips"))
        .withColumn("share", F.col("airport_trips") / F.col("trips"))
    )


def hot_cells_by_zone(hot: DataFrame, zones: DataFrame, cell_size: float) -> DataFrame:
    """Zones holding the centres of hot cells: count, distinct steps and largest z."""
    centres = hot.withColumns({
        "_lon": (F.col("cell_x") + 0.5) * F.lit(cell_size),
        "_lat": (F.col("cell_y") + 0.5) * F.lit(cell_size),
    })
    placed = assign_zone(centres, zones, "_lon", "_lat").where(F.col("zone_id").isNotNull())
    per_zone = placed.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("hot_cells"),
        F.count_distinct("time_step").alias("hot_steps"),
        F.max("z_score").alias("max_z"),
    )
    return per_zone.join(zones.select("zone_id", "zone_name"), "zone_id", "left").select(
        "zone_id", "zone_name", "hot_cells", "hot_steps", "max_z"
    )


def unusual_zone_days(trips: DataFrame, least_score: float = 3.0, most_days_late: int = 30) -> DataFrame:
    """Zone-days with far more or fewer drop-offs than the zone's median for that weekday.

    Every zone has every date from the first to the last drop-off, with 0
    trips where there are none. ``score`` is the distance from the median in
    square roots of it (of 1, if it is below 1). Trips that arrived before they
    ended, or over ``most_days_late`` days after, are clock faults and left out.
    """
    end = F.col("dropoff_ts")
    rows = trips.where(F.col("dropoff_zone_id").isNotNull() & F.col("received_at").between(end, end + F.make_dt_interval(F.lit(most_days_late))))
    counts = rows.groupBy(F.col("dropoff_zone_id").alias("zone_id"), F.to_date(end).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    span = counts.agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = attach_one_row(counts.select("zone_id").distinct(), span).select("zone_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    filled = calendar.join(counts, ["zone_id", "day"], "left").fillna(0, subset=["trips"])
    weekday = Window.partitionBy("zone_id", F.dayofweek("day"))  # a zone's dates, not its trips
    usual = filled.withColumn("usual", F.median("trips").over(weekday))
    scored = usual.withColumn("score", (F.col("trips") - F.col("usual")) / F.sqrt(F.greatest("usual", F.lit(1.0))))
    return scored.where(F.abs("score") >= least_score).select("zone_id", "day", "trips", "usual", "score")
