"""Table-level jobs: each reads the input tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (trips, trip_lines, trip_updates, taxis, zones,
study_grids). Jobs that persist a table write it under the session's
shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.config import DEFAULT_GRID, GridColumns, GridSpec, wall_clock
from hotgrid.functions.binning import cell_index
from hotgrid.functions.box import in_abs_box
from hotgrid.operators import approx, backtest, cleaning, density, fleet, flows, models, ranking, shifts, spatial, squares, surges, temporal, tiles, zones
from hotgrid.operators.cube import KEY, assign_cells, assign_grid_cells, assign_time_steps, build_cube
from hotgrid.operators.neighbors import (
    drop_isolated_cells,
    expand_neighborhood,
    keep_occupied_cells,
    neighbor_sums,
    occupied_neighborhoods,
)
from hotgrid.operators.permutation import permutation_p_values
from hotgrid.operators.points import dropoff_points, filter_study_area
from hotgrid.operators.scoring import add_p_values, attach_one_row, cell_moments, getis_ord_scores, sort_by_score
from hotgrid.plans.corrections import CorrectedTrips
from hotgrid.plans.hot_spots import (
    RESULT_COLUMNS,
    cube_of_points,
    hot_spots,
    rank_cube,
    score_cube,
    trip_points,
)
from hotgrid.plans.loading import TripStore
from hotgrid.session import fresh_dir, job_dir, written_once
from hotgrid.sources import lines as text
from hotgrid.sources.map_layer import map_layer, write_geojson
from hotgrid.sources.sinks import VersionedTable, write_hot_spot_lines
from hotgrid.sources.tables import read_table

GRID = DEFAULT_GRID
log = logging.getLogger(__name__)


def _trips(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "trips")


def _cube(spark: SparkSession, d: str, with_trips: bool = False) -> DataFrame:
    return cube_of_points(trip_points(_trips(spark, d)), GRID, with_trips=with_trips)


def _scored(spark: SparkSession, d: str) -> DataFrame:
    """Scored cells of the flagship, unsorted, with value and neighbour terms."""
    return score_cube(_cube(spark, d))


def _deduped(spark: SparkSession, d: str, *columns: str) -> DataFrame:
    """Trips without repeated deliveries; only ``columns`` beside the keys are read if any are named."""
    trips = _trips(spark, d)
    return cleaning.dedupe_trips(trips.select("trip_id", "received_at", *columns) if columns else trips)


# The flagship and its steps ---------------------------------------------------------------


def hot_spots_job(spark: SparkSession, d: str) -> DataFrame:
    """Ranked hot spot cells of the default setting over every trip row."""
    return hot_spots(_trips(spark, d))


def dropoff_points_job(spark: SparkSession, d: str) -> DataFrame:
    return dropoff_points(_trips(spark, d), keep=("trip_id", "received_at"))


def filter_study_area_job(spark: SparkSession, d: str) -> DataFrame:
    rows = _trips(spark, d).select("trip_id", "received_at", "dropoff_lon", "dropoff_lat")
    return filter_study_area(rows, GRID.columns(), "dropoff_lon", "dropoff_lat")


def assign_grid_cells_job(spark: SparkSession, d: str) -> DataFrame:
    rows = _trips(spark, d).where(F.col("dropoff_lon").isNotNull() & F.col("dropoff_lat").isNotNull())
    cells = assign_grid_cells(rows, GRID.columns(), lon="dropoff_lon", lat="dropoff_lat")
    return cells.select("trip_id", "received_at", "cell_x", "cell_y")


def assign_time_steps_job(spark: SparkSession, d: str) -> DataFrame:
    steps = assign_time_steps(_trips(spark, d), GRID.columns(), ts="dropoff_ts")
    return steps.select("trip_id", "received_at", "time_step")


def build_cube_job(spark: SparkSession, d: str) -> DataFrame:
    return _cube(spark, d)


def cell_moments_job(spark: SparkSession, d: str) -> DataFrame:
    return cell_moments(_cube(spark, d))


def expand_neighborhood_job(spark: SparkSession, d: str) -> DataFrame:
    return expand_neighborhood(_cube(spark, d))


def neighbor_sums_job(spark: SparkSession, d: str) -> DataFrame:
    return neighbor_sums(_cube(spark, d))


def keep_occupied_cells_job(spark: SparkSession, d: str) -> DataFrame:
    return keep_occupied_cells(neighbor_sums(_cube(spark, d)))


def drop_isolated_cells_job(spark: SparkSession, d: str) -> DataFrame:
    return drop_isolated_cells(occupied_neighborhoods(_cube(spark, d)))


def getis_ord_scores_job(spark: SparkSession, d: str) -> DataFrame:
    occupied = occupied_neighborhoods(_cube(spark, d))
    return getis_ord_scores(drop_isolated_cells(occupied), cell_moments(occupied))


def add_p_values_job(spark: SparkSession, d: str) -> DataFrame:
    occupied = occupied_neighborhoods(_cube(spark, d))
    scored = getis_ord_scores(drop_isolated_cells(occupied), cell_moments(occupied))
    return add_p_values(scored).select(*RESULT_COLUMNS)


def sort_by_score_job(spark: SparkSession, d: str) -> DataFrame:
    return ranking.rank_scored(_scored(spark, d).select(*RESULT_COLUMNS)).select("rank", *RESULT_COLUMNS)


def top_hot_cells_job(spark: SparkSession, d: str) -> DataFrame:
    return ranking.top_cells(_scored(spark, d).select(*RESULT_COLUMNS), 100).select("rank", *RESULT_COLUMNS)


def cold_spots_job(spark: SparkSession, d: str) -> DataFrame:
    return ranking.cold_spots(_scored(spark, d)).select(*RESULT_COLUMNS)


def significant_hot_spots_job(spark: SparkSession, d: str) -> DataFrame:
    rows = ranking.significant_cells(_scored(spark, d))
    return sort_by_score(rows).select(*RESULT_COLUMNS, "kind", "confidence")


def fdr_hot_spots_job(spark: SparkSession, d: str) -> DataFrame:
    rows = ranking.benjamini_hochberg(_scored(spark, d).select(*RESULT_COLUMNS), 0.05)
    return sort_by_score(rows).select(*RESULT_COLUMNS, "q_value")


def significance_bands_job(spark: SparkSession, d: str) -> DataFrame:
    return ranking.significance_bands(_scored(spark, d))


# Over the time series of each map cell -----------------------------------------------------


def hot_spot_persistence_job(spark: SparkSession, d: str) -> DataFrame:
    return temporal.hot_spot_persistence(_scored(spark, d))


def hot_spot_trend_job(spark: SparkSession, d: str) -> DataFrame:
    return temporal.hot_spot_trend(_scored(spark, d))


def emerging_hot_spots_job(spark: SparkSession, d: str) -> DataFrame:
    """Pattern of every map cell up to the last step that trips cover; later ones come from meters whose clock was wrong."""
    scored = written_once(_scored(spark, d), "scored")
    _, last = models.covered_steps(_trips(spark, d), GRID)
    scored = scored.where(F.col("time_step") <= last)
    return temporal.emerging_hot_spots(scored, temporal.hot_spot_trend(scored), F.lit(last))


def cell_time_series_job(spark: SparkSession, d: str) -> DataFrame:
    return temporal.cell_time_series(_cube(spark, d))


# Other spatial statistics ----------------------------------------------------------------


def hot_spot_clusters_job(spark: SparkSession, d: str) -> DataFrame:
    hot = _scored(spark, d).where(ranking.is_hot(0.05)).select(*KEY, "value")
    return spatial.cluster_cells(hot)


def global_morans_i_job(spark: SparkSession, d: str) -> DataFrame:
    occupied = occupied_neighborhoods(_cube(spark, d))
    return spatial.global_morans_i(occupied, cell_moments(occupied))


def local_morans_i_job(spark: SparkSession, d: str) -> DataFrame:
    occupied = occupied_neighborhoods(_cube(spark, d))
    return spatial.local_morans_i(occupied, cell_moments(occupied))


# Variants of the flagship ----------------------------------------------------------------


def permutation_p_values_job(spark: SparkSession, d: str) -> DataFrame:
    """How often randomly drawn cells reach each cell's neighbour sum."""
    cube = written_once(_cube(spark, d), "cube")
    return permutation_p_values(score_cube(cube), cube)


def hot_spots_textbook_gi_star_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), statistic="gi_star")


def hot_spots_floor_binning_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), GridSpec(binning="floor"))


def hot_spots_200m_two_hours_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), GridSpec(cell_size=0.0025, step_seconds=7200))


def hot_spots_pickups_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), end="pickup")


def hot_spots_trip_counts_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), weight="trips")


def hot_spots_fare_weighted_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), weight="total_amount")


def hot_spots_by_vendor_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_trips(spark, d), by=["vendor_id"])


def hot_spots_deduplicated_job(spark: SparkSession, d: str) -> DataFrame:
    return hot_spots(_deduped(spark, d, "dropoff_ts", "dropoff_lon", "dropoff_lat", "passenger_count"))


def hot_spots_after_updates_job(spark: SparkSession, d: str) -> DataFrame:
    trips = _trips(spark, d).select("trip_id", "received_at", "dropoff_ts", *cleaning.UPDATABLE)
    corrected = cleaning.merge_trip_updates(trips, read_table(spark, d, "trip_updates"))
    return hot_spots(corrected)


def hot_spots_time_window_job(spark: SparkSession, d: str) -> DataFrame:
    start, end = datetime(2015, 1, 1), datetime(2015, 2, 1)
    ts = F.col("dropoff_ts")
    window = _trips(spark, d).where((ts >= wall_clock(start)) & (ts < wall_clock(end)))
    return hot_spots(window)


def sampled_hot_spots_job(spark: SparkSession, d: str, fraction: float = 0.25, seed: int = 7) -> DataFrame:
    """Exploratory run on a Bernoulli sample of trips, each sampled point weighted by 1 / fraction."""
    sample = _trips(spark, d).sample(withReplacement=False, fraction=fraction, seed=seed)
    return hot_spots(sample, weight=F.col("passenger_count").cast("double") / fraction)


# Analysis settings from the study_grids table ----------------------------------------------


def _swept_points(trips: DataFrame, study_grids: DataFrame) -> tuple[DataFrame, GridColumns]:
    """Each point once per setting whose box holds it, with grid_id and that setting's parameters as columns.

    The settings enter the plan as one array, and a point is only multiplied
    by those that are left after the box test.
    """
    settings = study_grids.agg(F.collect_list(F.struct(
        "grid_id",
        F.col("cell_size_deg").cast("double").alias("_cell"),
        F.col("step_seconds").cast("long").alias("_step"),
        F.col("origin_ts").cast("timestamp_ntz").alias("_origin"),
        F.col("min_abs_lon").alias("_lo_x"), F.col("max_abs_lon").alias("_hi_x"),
        F.col("min_abs_lat").alias("_lo_y"), F.col("max_abs_lat").alias("_hi_y"),
    )).alias("_settings"))
    held = F.filter("_settings", lambda g: in_abs_box(F.col("lon"), F.col("lat"), g["_lo_x"], g["_hi_x"], g["_lo_y"], g["_hi_y"]))
    points = attach_one_row(trip_points(trips), settings)
    points = points.select(*[c for c in points.columns if c != "_settings"], F.inline(held))
    cols = GridColumns(
        cell_size=F.col("_cell"), step_seconds=F.col("_step"), origin=F.col("_origin"),
        min_abs_lon=F.col("_lo_x"), max_abs_lon=F.col("_hi_x"),
        min_abs_lat=F.col("_lo_y"), max_abs_lat=F.col("_hi_y"),
    )
    return points, cols


def _swept_cube(spark: SparkSession, d: str) -> DataFrame:
    """The cube of every setting, written once: its cells are read for the moments and for the neighbour sums."""
    points, cols = _swept_points(_trips(spark, d), read_table(spark, d, "study_grids"))
    return written_once(cube_of_points(points, cols, "truncate", by=["grid_id"]), "swept_cube")


def hot_spots_grid_sweep_job(spark: SparkSession, d: str) -> DataFrame:
    """Ranked cells of every setting; the scores are written before the global sort, which reads its input twice."""
    by, cube = ["grid_id"], _swept_cube(spark, d)
    local = drop_isolated_cells(occupied_neighborhoods(cube, by))
    scored = add_p_values(getis_ord_scores(local, cell_moments(cube, by), by)).select(*by, *RESULT_COLUMNS)
    return sort_by_score(written_once(scored, "swept_scores"), by)


def grid_resolution_summary_job(spark: SparkSession, d: str) -> DataFrame:
    cube = _swept_cube(spark, d)
    moments = cell_moments(cube, by=["grid_id"])
    local = occupied_neighborhoods(cube, by=["grid_id"])
    isolated = local.groupBy("grid_id").agg(F.count_if(F.col("neighbor_count") == 0).alias("isolated"))
    return moments.join(isolated, "grid_id").select(
        "grid_id", F.col("n").alias("cells"), "mean", "stddev", "isolated",
        (F.col("n") - F.col("isolated")).alias("scored"),
    )


# Cube summaries ----------------------------------------------------------------------------


def cube_value_histogram_job(spark: SparkSession, d: str) -> DataFrame:
    local = occupied_neighborhoods(_cube(spark, d))
    v = F.col("value")
    bucket = F.when(v == 0, 0).otherwise(F.length(F.bin(v))).cast("int")
    return local.groupBy(bucket.alias("bucket"), F.col("neighbor_count").cast("int").alias("neighbor_count")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("value").alias("passengers")
    )


def step_summary_job(spark: SparkSession, d: str) -> DataFrame:
    g = GRID.columns()
    points = assign_time_steps(trip_points(_trips(spark, d)), g)
    flag = in_abs_box(F.col("lon"), F.col("lat"), g.min_abs_lon, g.max_abs_lon, g.min_abs_lat, g.max_abs_lat)
    cells = assign_grid_cells(points, g).withColumn("_in", flag).withColumns({
        "cell_x": F.when(F.col("_in"), F.col("cell_x")),
        "cell_y": F.when(F.col("_in"), F.col("cell_y")),
    })
    per_cell = cells.groupBy("time_step", "_in", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("_points"), F.sum("weight").alias("_value")
    )
    return per_cell.groupBy("time_step").agg(
        F.sum("_points").alias("points"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("_points"))), F.lit(0)).cast("long").alias("in_box"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("_value"))), F.lit(0)).cast("long").alias("passengers"),
        F.count_if(F.col("_in")).alias("cells"),
        F.max(F.when(F.col("_in"), F.col("_value"))).alias("max_value"),
    )


# Approximate summaries ---------------------------------------------------------------------


def _cells(spark: SparkSession, d: str) -> DataFrame:
    g = GRID.columns()
    return assign_cells(filter_study_area(trip_points(_trips(spark, d)), g), g)


def approx_cells_per_step_job(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_cells_per_step(_cells(spark, d))


def approx_cell_value_quantiles_job(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_value_quantiles(_cube(spark, d))


def approx_heavy_cells_job(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_heavy_cells(_cells(spark, d))


def approx_taxis_per_zone_day_job(spark: SparkSession, d: str) -> DataFrame:
    rows = _trips(spark, d).where(F.col("taxi_id").isNotNull() & F.col("dropoff_zone_id").isNotNull())
    rows = rows.select("dropoff_zone_id", F.to_date("dropoff_ts").alias("day"), "taxi_id")
    return approx.approx_distinct_per_group(rows, ["dropoff_zone_id", "day"], "taxi_id", "taxis")


def approx_trip_duration_quantiles_job(spark: SparkSession, d: str) -> DataFrame:
    return fleet.approx_trip_duration_quantiles(_deduped(spark, d, "pickup_ts", "dropoff_ts", "dropoff_zone_id"))


# Feed hygiene ------------------------------------------------------------------------------


def dedupe_trips_job(spark: SparkSession, d: str) -> DataFrame:
    table = VersionedTable(spark, job_dir(spark, "tables", "trips_deduplicated"))
    version = table.write(_deduped(spark, d))
    return table.read(version)


def merge_trip_updates_job(spark: SparkSession, d: str) -> DataFrame:
    """The corrections feed merged into a stored trips table, which later feeds build on."""
    trips = _trips(spark, d)
    store = CorrectedTrips(spark, fresh_dir(spark, "tables", "trips_corrected"), trips.schema)
    store.apply("trips", trips=trips)
    store.apply("corrections", updates=read_table(spark, d, "trip_updates"))
    log.info("%d changes concern trips that never came", store.unknown_changes())
    return store.trips().select("trip_id", *cleaning.UPDATABLE, "changes_applied")


def maintain_corrected_cube_job(spark: SparkSession, d: str) -> DataFrame:
    """The cube after every day's trips and corrections were merged into the stored one."""
    trips = _trips(spark, d).select("trip_id", "received_at", "dropoff_ts", *cleaning.UPDATABLE)
    store = CorrectedTrips(spark, fresh_dir(spark, "tables", "corrected_cube"), trips.schema)
    store.apply_days(trips, read_table(spark, d, "trip_updates"))
    return store.cube()


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` as the new version of a stored table."""
    table = VersionedTable(spark, job_dir(spark, "tables", name))
    return table.read(table.write(df))


def validate_trips_job(spark: SparkSession, d: str) -> DataFrame:
    """Usable trips go to the clean table as they are; the rejected ones, with reasons, to a quarantine table."""
    clean, rejected = cleaning.split_valid_trips(_trips(spark, d))
    _stored(spark, "trips_clean", clean)
    return _stored(spark, "trips_rejected", rejected).select("trip_id", "received_at", "reasons")


def trip_quality_report_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.trip_quality_report(_trips(spark, d))


def late_arrivals_job(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.late_arrivals(_trips(spark, d))


def write_cube_table_job(spark: SparkSession, d: str) -> DataFrame:
    table = VersionedTable(spark, job_dir(spark, "tables", "cube"))
    version = table.write(_cube(spark, d, with_trips=True), partition_by=["time_step"])
    return table.read(version).select("cell_x", "cell_y", F.col("time_step").cast("long"), "value", "trips")


# Vehicles, vendors and zones ---------------------------------------------------------------


def idle_time_between_trips_job(spark: SparkSession, d: str) -> DataFrame:
    return fleet.idle_time_between_trips(_deduped(spark, d, "taxi_id", "pickup_ts", "dropoff_ts", "dropoff_zone_id"))


def taxi_shifts_job(spark: SparkSession, d: str) -> DataFrame:
    return fleet.taxi_shifts(_deduped(spark, d, "taxi_id", "pickup_ts", "dropoff_ts", "total_amount"))


def taxi_activity_job(spark: SparkSession, d: str) -> DataFrame:
    return fleet.taxi_activity(_deduped(spark, d, "taxi_id", "pickup_ts", "dropoff_ts", "passenger_count", "total_amount"), read_table(spark, d, "taxis"))


def vendor_day_share_job(spark: SparkSession, d: str) -> DataFrame:
    return fleet.vendor_day_share(_deduped(spark, d, "vendor_id", "dropoff_ts", "passenger_count"))


def trip_duration_by_zone_job(spark: SparkSession, d: str) -> DataFrame:
    return fleet.trip_duration_by_zone(_deduped(spark, d, "pickup_ts", "dropoff_ts", "dropoff_zone_id"))


def assign_zones_job(spark: SparkSession, d: str) -> DataFrame:
    return zones.assign_zones(_trips(spark, d), read_table(spark, d, "zones"))


def zone_day_counts_job(spark: SparkSession, d: str) -> DataFrame:
    return zones.zone_day_counts(_deduped(spark, d, "dropoff_zone_id", "dropoff_ts", "passenger_count", "total_amount"), read_table(spark, d, "zones"))


def od_zone_flows_job(spark: SparkSession, d: str) -> DataFrame:
    return zones.od_zone_flows(_deduped(spark, d, "pickup_zone_id", "dropoff_zone_id", "passenger_count", "trip_distance", "total_amount"))


def airport_share_by_day_job(spark: SparkSession, d: str) -> DataFrame:
    return zones.airport_share_by_day(_deduped(spark, d, "dropoff_zone_id", "dropoff_ts"), read_table(spark, d, "zones"), "2014-11-01", "2015-02-28")


def hot_cells_by_zone_job(spark: SparkSession, d: str) -> DataFrame:
    hot = _scored(spark, d).where(ranking.is_hot(0.05))
    return zones.hot_cells_by_zone(hot, read_table(spark, d, "zones"), GRID.cell_size)


def unusual_zone_days_job(spark: SparkSession, d: str) -> DataFrame:
    return zones.unusual_zone_days(_deduped(spark, d, "dropoff_zone_id", "dropoff_ts"))


def hot_spot_map_layer_job(spark: SparkSession, d: str) -> DataFrame:
    """Significant hot cells written as GeoJSON for mapping software, and returned."""
    hot = _scored(spark, d).where(ranking.is_hot(0.05))
    layer = written_once(map_layer(hot, read_table(spark, d, "zones"), GRID), "map_layer")
    write_geojson(layer, fresh_dir(spark, "map_layer_geojson"))
    return layer


def _dropoff_cells(trips: DataFrame, cell_size: float, *columns: str) -> DataFrame:
    """Map cells of ``cell_size`` degrees of the drop-offs in the study box, with ``columns``."""
    inside = filter_study_area(trips, GRID.columns(), "dropoff_lon", "dropoff_lat")
    size = GridSpec(cell_size=cell_size).columns()
    return assign_grid_cells(inside, size, lon="dropoff_lon", lat="dropoff_lat").select("cell_x", "cell_y", *columns)


def demand_surges_job(spark: SparkSession, d: str) -> DataFrame:
    """The 50 strongest short surges of drop-offs, west of Greenwich and north of the equator, on a 0.01-degree grid."""
    trips = cleaning.with_sound_clock(_deduped(spark, d, "dropoff_ts", "dropoff_lon", "dropoff_lat")).where("dropoff_lon < 0 and dropoff_lat > 0")
    return surges.demand_surges(_dropoff_cells(trips, 0.01, F.to_date("dropoff_ts").alias("day")))


def adaptive_grid_job(spark: SparkSession, d: str) -> DataFrame:
    """Squares with at most a thousandth of all drop-offs each."""
    trips = _deduped(spark, d, "dropoff_lon", "dropoff_lat", "passenger_count")
    return squares.adaptive_squares(_dropoff_cells(trips, GRID.cell_size, "passenger_count"))


def dropoff_density_clusters_job(spark: SparkSession, d: str) -> DataFrame:
    """Places where drop-offs crowd together within 0.001 degrees."""
    trips = _deduped(spark, d, "dropoff_lon", "dropoff_lat", "passenger_count")
    inside = filter_study_area(trips, GRID.columns(), "dropoff_lon", "dropoff_lat")
    return density.density_clusters(inside.select(
        "trip_id", F.col("dropoff_lon").alias("lon"), F.col("dropoff_lat").alias("lat"), F.col("passenger_count").alias("passengers")))


def zone_demand_shifts_job(spark: SparkSession, d: str) -> DataFrame:
    """When the weekly drop-offs of a zone moved to a new lasting level."""
    trips = cleaning.with_sound_clock(_deduped(spark, d, "dropoff_zone_id", "dropoff_ts")).where("dropoff_zone_id is not null")
    return shifts.demand_shifts(trips.select(F.col("dropoff_zone_id").alias("zone_id"), F.to_date("dropoff_ts").alias("day")))


def heat_map_tiles_job(spark: SparkSession, d: str) -> DataFrame:
    """All drop-offs as heat map tiles, written so that each can be read alone."""
    pixels = tiles.heat_map_pixels(filter_study_area(trip_points(_trips(spark, d)), GRID.columns()))
    out = fresh_dir(spark, "heat_map_tiles")
    tiles.write_tiles(pixels, out)
    return spark.read.schema(pixels.schema).parquet(out).select(*pixels.columns)


def hot_spot_backtest_job(spark: SparkSession, d: str) -> DataFrame:
    """How many passengers of the next step get out where this one's hot spots are."""
    return backtest.backtest_hot_spots(written_once(_cube(spark, d), "cube"))


FLOW_KEY = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")


def hot_trip_flows_job(spark: SparkSession, d: str, cell_size: float = 0.01) -> DataFrame:
    """The hot spot statistic over links between pickup and drop-off cells."""
    g, trips = GRID.columns(), _trips(spark, d).where("passenger_count is not null")
    for end in ("pickup", "dropoff"):
        trips = filter_study_area(trips, g, f"{end}_lon", f"{end}_lat")
    cells = [cell_index(F.col(f"{end}_{c}"), cell_size).alias(k) for k, (end, c) in zip(FLOW_KEY, (("pickup", "lon"), ("pickup", "lat"), ("dropoff", "lon"), ("dropoff", "lat")))]
    links = trips.select(*cells, "passenger_count").groupBy(*FLOW_KEY).agg(F.sum("passenger_count").alias("value"))
    local = flows.neighbors_around(links, FLOW_KEY)
    scored = add_p_values(getis_ord_scores(drop_isolated_cells(local), cell_moments(local)))
    return sort_by_score(scored, key=FLOW_KEY).select(*FLOW_KEY, F.col("value").alias("passengers"), "neighbor_count", "z_score", "p_value")


ZONE_GRID_COLUMNS = 20


def zone_hot_spots_job(spark: SparkSession, d: str) -> DataFrame:
    """The hot spot statistic over (zone, 2-day step) cells, zones laid out on their 20-column grid."""
    rows = _trips(spark, d).where(
        F.col("dropoff_zone_id").between(1, 260) & F.col("dropoff_ts").isNotNull() & F.col("passenger_count").isNotNull()
    )
    z = F.col("dropoff_zone_id") - 1
    cells = assign_time_steps(
        rows.select(
            F.col("dropoff_ts").alias("ts"),
            F.col("passenger_count").cast("long").alias("weight"),
            (z % ZONE_GRID_COLUMNS).cast("long").alias("cell_x"),
            ((z - z % ZONE_GRID_COLUMNS) / ZONE_GRID_COLUMNS).cast("long").alias("cell_y"),
        ),
        GRID.columns(),
    )
    scored = score_cube(build_cube(cells))
    zone_id = (F.col("cell_y") * ZONE_GRID_COLUMNS + F.col("cell_x") + 1).cast("int")
    return scored.select(zone_id.alias("zone_id"), "time_step", "z_score", "p_value").orderBy(
        F.col("z_score").desc_nulls_last(), "zone_id", "time_step"
    )


# Delivered text lines ----------------------------------------------------------------------


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "trip_lines").select(*text.LINE_COLUMNS)


def drop_header_lines_job(spark: SparkSession, d: str) -> DataFrame:
    return text.drop_header_lines(_lines(spark, d))


def drop_empty_lines_job(spark: SparkSession, d: str) -> DataFrame:
    return text.drop_empty_lines(_lines(spark, d))


def parse_trip_lines_job(spark: SparkSession, d: str) -> DataFrame:
    return text.parse_trip_lines(_lines(spark, d))


def quarantine_trip_lines_job(spark: SparkSession, d: str) -> DataFrame:
    """Valid lines go to the trips table, the others with their reason to a quarantine table."""
    trips, bad = text.quarantine_split(_lines(spark, d))
    _stored(spark, "trip_lines_quarantine", bad)
    return _stored(spark, "trip_lines_trips", trips)


def load_trip_files_job(spark: SparkSession, d: str) -> DataFrame:
    """Every delivered file loaded once into a new store, re-sent copies skipped."""
    store = TripStore(spark, fresh_dir(spark, "trip_store"))
    store.load(_lines(spark, d))
    return store.files().drop("content")


def line_quality_report_job(spark: SparkSession, d: str) -> DataFrame:
    return text.line_quality_report(_lines(spark, d))


def write_hot_spot_lines_job(spark: SparkSession, d: str) -> DataFrame:
    out = fresh_dir(spark, "hot_spot_lines")
    write_hot_spot_lines(hot_spots(_trips(spark, d)), out)
    written = text.read_text_lines(spark, out)
    # Files follow each other in rank order, so a line's rank is its number and the lines of the files before.
    files = written.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file_name", F.coalesce(before, F.lit(0)).alias("_before"))  # one row a file
    return written.join(F.broadcast(starts), "file_name").select((F.col("_before") + F.col("line_no")).alias("rank"), "line")


# Learned summaries ---------------------------------------------------------------------------


def kmeans_dropoff_centers_job(spark: SparkSession, d: str, k: int = 8) -> DataFrame:
    """k drop-off centres over in-box positions with their true (western, northern) signs."""
    lon, lat = F.col("lon"), F.col("lat")
    points = filter_study_area(trip_points(_trips(spark, d)), GRID.columns()).where((lon < 0) & (lat > 0))
    return models.kmeans_centers(points, k=k)


def forecast_cell_demand_job(spark: SparkSession, d: str, held_out: float = 0.25) -> DataFrame:
    """Passenger forecasts per map cell for the last quarter of the time steps and the step after them."""
    cube = _cube(spark, d)
    first, last = models.covered_steps(_trips(spark, d), GRID)
    return models.forecast_demand(cube, first, last - int((last - first) * held_out), last)
