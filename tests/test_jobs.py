"""Jobs over the test tables: approximate summaries, the batch ledger, plans."""

import pytest
from pyspark.sql import functions as F

from hotgrid.plans import jobs
from hotgrid.plans.ledger import CubeLedger


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def test_heavy_cells_guarantee(spark, tables):
    cube = {(r.cell_x, r.cell_y, r.time_step): r.value for r in jobs.build_cube_job(spark, tables).collect()}
    total = sum(cube.values())
    got = {(r.cell_x, r.cell_y, r.time_step): r.est_value for r in jobs.approx_heavy_cells_job(spark, tables).collect()}
    for k, v in cube.items():
        if v >= 0.001 * total:
            assert k in got
    for k, est in got.items():
        assert cube[k] >= 0.0005 * total
        assert abs(est - cube[k]) <= 0.0005 * total


def test_approx_distinct_cells_per_step(spark, tables):
    exact = {r.time_step: r.n for r in jobs._cells(spark, tables).groupBy("time_step")
             .agg(F.count_distinct("cell_x", "cell_y").alias("n")).collect()}
    got = {r.time_step: r.cells for r in jobs.approx_cells_per_step_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_ledger_applies_each_batch_once(spark, tables, tmp_path):
    cells = jobs._cells(spark, tables)
    ledger = CubeLedger(spark, str(tmp_path / "ledger"))
    early = cells.where(F.col("time_step") < 0)
    late = cells.where(F.col("time_step") >= 0)
    assert ledger.cube().count() == 0
    assert ledger.apply("early", early)
    ledger.compact()
    assert ledger.apply("late", late)
    assert not CubeLedger(spark, str(tmp_path / "ledger")).apply("late", late)
    merged = sorted((r.cell_x, r.cell_y, r.time_step, r.value) for r in ledger.cube().collect())
    whole = sorted(tuple(r) for r in jobs.build_cube_job(spark, tables).collect())
    assert merged == whole
    ledger.compact()
    assert sorted((r.cell_x, r.cell_y, r.time_step, r.value) for r in ledger.cube().collect()) == whole


def test_flagship_plan_shape(spark, tables):
    df = jobs.hot_spots_job(spark, tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "CartesianProduct" not in final
    assert "PythonUDF" not in final and "ArrowEvalPython" not in final and "BatchEvalPython" not in final
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_dedupe_is_idempotent(spark, tables):
    once = jobs._deduped(spark, tables)
    from hotgrid.operators.cleaning import dedupe_trips
    assert sorted(dedupe_trips(once).collect()) == sorted(once.collect())
    assert once.count() == once.select("trip_id").distinct().count()


def test_settings_are_compared_with_one_neighbour_step(spark, tables):
    step = "Generate inline([[-1,-1,-1]"
    plan = lambda job: job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan(jobs.grid_resolution_summary_job).count(step) == 1
    assert step not in plan(jobs.hot_spots_grid_sweep_job)  # the sort, which reads its input twice, starts from written scores
