"""Other spatial statistics over the occupied cube and clusters of hot cells.

Moran's I needs sum_ij w_ij (x_i - m)(x_j - m) over 26-neighbour links.
With 0/1 weights it equals sum_i (x_i - m)(a_i - k_i m), where k_i and a_i
are the occupied-neighbour count and sum of cell i, so both statistics
come from the neighbour sums without forming any pair of cells.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.cube import KEY
from hotgrid.operators.neighbors import OFFSETS
from hotgrid.operators.scoring import attach_one_row
from hotgrid.session import fresh_dir


def _centred(local: DataFrame, moments: DataFrame) -> DataFrame:
    rows = attach_one_row(local, moments.select(F.col("mean").alias("_mean"), (F.col("stddev") * F.col("stddev")).alias("_var")))
    k, a, x = (F.col(c).cast("double") for c in ("neighbor_count", "neighbor_sum", "value"))
    return rows.withColumns({"_dev": x - F.col("_mean"), "_lag": a - k * F.col("_mean")})


def global_morans_i(local: DataFrame, moments: DataFrame) -> DataFrame:
    """n, links W and Moran's I over occupied cells (``local`` includes isolated cells)."""
    rows = _centred(local, moments)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("neighbor_count"), F.lit(0)).cast("long").alias("links"),
        F.sum(F.col("_dev") * F.col("_lag")).alias("_cross"),
        F.sum(F.col("_dev") * F.col("_dev")).alias("_ss"),
    )
    ratio = F.try_divide(F.col("n").cast("double"), F.col("links").cast("double"))
    return agg.select("n", "links", F.try_multiply(ratio, F.try_divide(F.col("_cross"), F.col("_ss"))).alias("morans_i"))


def local_morans_i(local: DataFrame, moments: DataFrame) -> DataFrame:
    """Local Moran's I and quadrant for occupied cells with at least one occupied neighbour."""
    rows = _centred(local.where(F.col("neighbor_count") > 0), moments)
    var = F.col("_var")
    dev, lag = F.col("_dev"), F.col("_lag")
    quadrant = (
        F.when((dev > 0) & (lag > 0), "HH")
        .when((dev < 0) & (lag < 0), "LL")
        .when((dev > 0) & (lag < 0), "HL")
        .when((dev < 0) & (lag > 0), "LH")
        .otherwise("none")
    )
    return rows.select(*KEY, F.try_multiply(F.try_divide(dev, var), lag).alias("local_i"), quadrant.alias("quadrant"))


def neighbor_links(cells: DataFrame) -> DataFrame:
    """Directed links (src -> dst) between distinct cells of ``cells`` within one step on every axis.

    Each cell probes its 26 neighbour positions with an equi-join on the
    key, so a cell has at most 26 links and no pair search is needed.
    """
    probes = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt"))
        for dx, dy, dt in OFFSETS if (dx, dy, dt) != (0, 0, 0)
    ])
    src = cells.select(*KEY, F.inline(probes)).select(
        F.struct(*KEY).alias("src"),
        F.struct(
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
            (F.col("time_step") + F.col("dt")).alias("time_step"),
        ).alias("dst"),
    )
    return src.join(cells.select(F.struct(*KEY).alias("dst")), "dst").select("src", "dst")


def connected_components(nodes: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """Label every node with the least node of its connected component.

    ``nodes`` has a struct column ``id``; ``links`` has ``src`` and ``dst``
    in both directions. Each round lowers every label to the least label
    among its neighbours, then jumps each label to the label of its label,
    which roughly halves the remaining distance. Every round is written
    once to ``work_dir`` (a folder in the shared checkpoint location) and
    read back, so lineage stays one round long, a lost executor recomputes
    one round, and the convergence check reads a flag instead of
    recomputing the round.
    """
    spark = nodes.sparkSession
    labels = nodes.select("id", F.col("id").alias("label"))
    for round_no in count():
        offered = (
            links.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        )
        lowered = labels.join(offered, "id", "left").select(
            "id", "label", F.least("label", F.coalesce("offer", "label")).alias("low")
        )
        jumped = (
            lowered.alias("l")
            .join(lowered.select("id", "low").alias("r"), F.col("l.low") == F.col("r.id"), "left")
            .select(
                F.col("l.id").alias("id"),
                F.least(F.col("l.low"), F.coalesce(F.col("r.low"), F.col("l.low"))).alias("label"),
                F.col("l.label").alias("_old"),
            )
            .withColumn("_changed", F.col("label") != F.col("_old"))
            .drop("_old")
        )
        path = f"{work_dir}/round={round_no}"
        jumped.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        labels = written.select("id", "label")
        if written.where("_changed").limit(1).count() == 0:
            return labels


def cluster_cells(cells: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Connected space-time clusters of ``cells`` (key and value) with their size and total.

    ``work_dir`` holds the rounds of the component search; by default a new
    folder under the session's shared folder.
    """
    spark = cells.sparkSession
    work_dir = work_dir or fresh_dir(spark, "components")
    # The cells and their links are written once: every round reads them,
    # and recomputing their lineage each round would redo the scoring.
    cells.select(*KEY, "value").write.mode("errorifexists").parquet(f"{work_dir}/cells")
    cells = spark.read.parquet(f"{work_dir}/cells")
    neighbor_links(cells).write.mode("errorifexists").parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    nodes = cells.select(F.struct(*KEY).alias("id"), "value")
    labels = connected_components(nodes.select("id"), links, work_dir)
    members = nodes.join(labels, "id")
    summary = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("value").alias("cluster_value")
    )
    return members.join(summary, "label").select(
        F.col("id.cell_x").alias("cell_x"),
        F.col("id.cell_y").alias("cell_y"),
        F.col("id.time_step").alias("time_step"),
        F.col("label.cell_x").alias("cluster_x"),
        F.col("label.cell_y").alias("cluster_y"),
        F.col("label.time_step").alias("cluster_t"),
        "cluster_cells",
        "cluster_value",
    )
