"""Hot cells as a map layer: rectangles with their period, zone and strength, written as GeoJSON."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.config import GridSpec, wall_clock
from hotgrid.operators.cube import KEY
from hotgrid.operators.zones import assign_zone

# Runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_layer(cells: DataFrame, zones: DataFrame, spec: GridSpec) -> DataFrame:
    """Bounds, period and zone name of scored ``cells`` (key, value, z_score).

    ``ends_at`` is the first minute after the step. Steps cut toward zero make
    step 0 begin a minute after the start of the step before it, which is left
    with that one minute.
    """
    x, y, size = F.col("cell_x"), F.col("cell_y"), F.lit(spec.cell_size)
    placed = assign_zone(cells.withColumns({"_lon": (x + 0.5) * size, "_lat": (y + 0.5) * size}), zones, "_lon", "_lat")
    names = zones.where("zone_id is not null").groupBy("zone_id").agg(F.min("zone_name").alias("zone_name"))
    begins = lambda step: wall_clock(spec.origin) + F.make_dt_interval(secs=(step * spec.step_seconds).cast("decimal(18,6)"))
    step, minute = F.col("time_step"), F.make_dt_interval(mins=F.lit(1))
    cut = spec.binning == "truncate"
    return placed.join(names, "zone_id", "left").select(
        *KEY, (x * size).alias("west"), (y * size).alias("south"), ((x + 1) * size).alias("east"), ((y + 1) * size).alias("north"),
        F.when(F.lit(cut) & (step == 0), begins(step - 1) + minute).otherwise(begins(step)).alias("starts_at"),
        F.when(F.lit(cut) & (step == -1), begins(step) + minute).otherwise(begins(step + 1)).alias("ends_at"),
        F.col("value").alias("passengers"), "z_score", "zone_name",
    )


def _collection(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of one part file between the lines that open and close a collection."""
    lines = lambda texts: pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["value"])
    yield lines(['{"type":"FeatureCollection","features":['])
    between = ""
    for batch in batches:
        texts = []
        for feature in batch.column(0).to_pylist():
            texts.append(between + feature)
            between = ","
        yield lines(texts)
    yield lines(["]}"])


def write_geojson(layer: DataFrame, path: str) -> None:
    """Write each row as a closed rectangle with the other columns as properties; fails if ``path`` exists.

    Every part file is a GeoJSON document of its own.
    """
    corner = lambda lon, lat: F.array(lon, lat)
    ring = F.array(*[corner(*c) for c in (("west", "south"), ("east", "south"), ("east", "north"), ("west", "north"), ("west", "south"))])
    bounds = ("west", "south", "east", "north")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")).alias("geometry"),
        F.struct(*[c for c in layer.columns if c not in bounds]).alias("properties"),
    )
    texts = layer.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
    texts.mapInArrow(_collection, "value string").write.mode("errorifexists").option("maxRecordsPerFile", 0).option("encoding", "UTF-8").text(path)
