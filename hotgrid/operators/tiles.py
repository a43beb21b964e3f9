"""Heat map tiles in the usual web map projection."""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pixels along the edge of a tile.
EDGE = 256


def heat_map_pixels(points: DataFrame, least_zoom: int = 10, most_zoom: int = 16) -> DataFrame:
    """zoom, tile_x, tile_y, pixel_x, pixel_y, trips and passengers of ``points`` (lon, lat, weight) at every zoom.

    Points are counted per pixel of the deepest zoom; every other pixel is four of
    the next one, so a count moves up by shifting its position.
    """
    side = float(EDGE << most_zoom)
    lat = F.radians("lat")
    x = F.floor((F.col("lon") + 180) / 360 * side)
    y = F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / pi) / 2 * side)
    deepest = points.groupBy(x.cast("long").alias("x"), y.cast("long").alias("y")).agg(F.count(F.lit(1)).alias("trips"), F.sum("weight").alias("passengers"))
    at = lambda zoom: F.struct(F.lit(zoom).alias("zoom"), F.shiftright("x", most_zoom - zoom).alias("px"), F.shiftright("y", most_zoom - zoom).alias("py"))
    pixels = deepest.select(F.inline(F.array(*map(at, range(least_zoom, most_zoom + 1)))), "trips", "passengers")
    summed = pixels.groupBy("zoom", "px", "py").agg(F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"))
    tile, pixel = (lambda c: F.shiftright(c, 8)), (lambda c: F.col(c).bitwiseAND(EDGE - 1).cast("int"))
    return summed.select("zoom", tile("px").alias("tile_x"), tile("py").alias("tile_y"), pixel("px").alias("pixel_x"), pixel("py").alias("pixel_y"), "trips", "passengers")


def write_tiles(pixels: DataFrame, path: str) -> None:
    """Write ``pixels`` to a new folder from which a tile can be read by zoom, tile_x and tile_y.

    Each column of tiles is a folder with one file, sorted by tile_y in small row
    groups, so a reader that filters by all three skips all others. A folder for
    every tile would take far longer to write and to list.
    """
    column = ("zoom", "tile_x")
    rows = pixels.repartition(*column).sortWithinPartitions(*column, "tile_y")
    rows.write.mode("errorifexists").option("parquet.block.size", 1 << 17).partitionBy(*column).parquet(path)
