"""Global positions over many partitions, adjusted p-values, and summaries of splits without rows."""

import pytest
from pyspark.sql import functions as F

from hotgrid.operators.approx import approx_heavy_cells
from hotgrid.operators.ranking import benjamini_hochberg, with_position
from hotgrid.plans import jobs


@pytest.fixture
def many_partitions(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _cells(spark, n):
    return spark.range(n).select(
        F.col("id").alias("cell_x"), F.lit(0).cast("long").alias("cell_y"), F.lit(0).cast("long").alias("time_step"),
        (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100_000.0).alias("u"))


def test_positions_are_one_to_n_in_order(spark, many_partitions):
    rows = with_position(_cells(spark, 20_000), [F.col("u").desc(), F.col("cell_x")]).collect()
    want = sorted(rows, key=lambda r: (-r.u, r.cell_x))
    assert [r["rank"] for r in want] == list(range(1, 20_001))


def test_ranked_hot_spots_keep_the_score_order(spark, many_partitions, data_dir):
    rows = jobs.sort_by_score_job(spark, f"{data_dir}/sf0.01").select("rank", "z_score").collect()
    rows.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    z = [r.z_score for r in rows if r.z_score is not None]
    assert z == sorted(z, reverse=True)


def test_adjusted_p_values_match_the_definition(spark, many_partitions):
    cells = _cells(spark, 5_000).select("*", (F.pow("u", F.lit(4)) / 2).alias("p_value")).drop("u")
    p = sorted(r.p_value for r in cells.collect())
    q, least = {}, 1.0
    for j in range(len(p), 0, -1):
        least = min(least, len(p) * p[j - 1] / j)
        q[p[j - 1]] = least
    got = benjamini_hochberg(cells, alpha=0.4).collect()
    assert got and len(got) == sum(q[x] <= 0.4 for x in p)
    assert all(abs(r.q_value - q[r.p_value]) < 1e-12 for r in got)


def test_heavy_cells_with_empty_splits(spark):
    cells = spark.createDataFrame([(1, 2, 3, 5)], "cell_x long, cell_y long, time_step long, weight long").repartition(4)
    assert [tuple(r) for r in approx_heavy_cells(cells).collect()] == [(1, 2, 3, 5)]


def test_sweep_takes_any_number_of_settings(spark, data_dir):
    grids = spark.read.parquet(f"{data_dir}/sf0.001/study_grids.parquet").where("grid_id = 1")
    many = grids.drop("grid_id").crossJoin(spark.range(65).withColumnRenamed("id", "grid_id"))
    points, _ = jobs._swept_points(jobs._trips(spark, f"{data_dir}/sf0.001"), many)
    counts = {r["count"] for r in points.groupBy("grid_id").count().collect()}
    assert points.select("grid_id").distinct().count() == 65 and len(counts) == 1
