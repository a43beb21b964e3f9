import math

import pytest

from hotgrid.operators.cube import build_cube
from hotgrid.operators.neighbors import occupied_neighborhoods
from hotgrid.operators.scoring import cell_moments
from hotgrid.plans.hot_spots import hot_spots, score_cube
from tests.helpers import cell_trip, trips_df

# Ten occupied cells of one small neighbourhood (cell_x, cell_y, time_step, value), with the
# neighbour terms, z-score and p-value that the statistic gives for them.
TEN_CELLS = [
    (-73985, 40758, 7, 1, 4, 12, 1.224745, 0.220671),
    (-73984, 40756, 7, 1, 5, 13, 1.000000, 0.317311),
    (-73984, 40758, 7, 1, 6, 14, 0.816497, 0.414216),
    (-73984, 40757, 7, 1, 8, 16, 0.500000, 0.617075),
    (-73984, 40757, 8, 1, 8, 16, 0.500000, 0.617075),
    (-73982, 40757, 7, 1, 3, 3, -0.654654, 0.512691),
    (-73985, 40757, 7, 9, 5, 5, -1.000000, 0.317311),
    (-73983, 40756, 7, 1, 5, 5, -1.000000, 0.317311),
    (-73983, 40758, 7, 1, 5, 5, -1.000000, 0.317311),
    (-73983, 40757, 7, 1, 7, 7, -1.527525, 0.126630),
]


def _trips(spark, cells):
    return trips_df(spark, [cell_trip(i, cx, cy, t, v) for i, (cx, cy, t, v) in enumerate(cells)])


def test_ten_cell_neighbourhood(spark):
    trips = _trips(spark, [c[:4] for c in TEN_CELLS])
    got = hot_spots(trips).collect()
    assert [(r.cell_x, r.cell_y, r.time_step) for r in got] == [c[:3] for c in TEN_CELLS]
    for r, c in zip(got, TEN_CELLS):
        assert r.z_score == pytest.approx(c[6], abs=1e-6)
        assert r.p_value == pytest.approx(c[7], abs=1e-6)
    scored = {(r.cell_x, r.cell_y, r.time_step): r for r in score_cube(
        build_cube(spark.createDataFrame([(c[0], c[1], c[2], c[3]) for c in TEN_CELLS],
                                         "cell_x long, cell_y long, time_step long, weight long"))).collect()}
    for c in TEN_CELLS:
        r = scored[c[:3]]
        assert (r.neighbor_count, r.neighbor_sum) == (c[4], c[5])


def test_ten_cell_moments(spark):
    trips = _trips(spark, [c[:4] for c in TEN_CELLS])
    from hotgrid.plans.hot_spots import cube_of_points, trip_points
    m = cell_moments(cube_of_points(trip_points(trips))).first()
    assert (m.n, m.total) == (10, 18)
    assert m.mean == pytest.approx(1.8) and m.stddev == pytest.approx(2.4)


def _cube(spark, cells):
    df = spark.createDataFrame(cells, "cell_x long, cell_y long, time_step long, value long")
    return df


def test_zero_and_isolated_cells(spark):
    cube = _cube(spark, [(0, 0, 0, 0), (1, 0, 0, 2), (2, 0, 0, 4), (9, 9, 9, 10)])
    m = cell_moments(cube).first()
    assert (m.n, m.mean) == (4, 4.0) and m.stddev == pytest.approx(math.sqrt(14))
    got = {(r.cell_x, r.cell_y, r.time_step): r.z_score for r in score_cube(cube).collect()}
    assert set(got) == {(0, 0, 0), (1, 0, 0), (2, 0, 0)}
    assert got[(0, 0, 0)] == pytest.approx(-0.534522, abs=1e-6)
    assert got[(1, 0, 0)] == pytest.approx(-0.925820, abs=1e-6)
    assert got[(2, 0, 0)] == pytest.approx(-0.534522, abs=1e-6)


def test_single_cell_has_no_rows(spark):
    assert score_cube(_cube(spark, [(0, 0, 0, 5)])).count() == 0


def test_no_variance_gives_null_scores(spark):
    rows = score_cube(_cube(spark, [(0, 0, 0, 3), (1, 0, 0, 3)])).collect()
    assert len(rows) == 2 and all(r.z_score is None and r.p_value is None for r in rows)


def test_large_values_do_not_wrap(spark):
    rows = sorted(score_cube(_cube(spark, [(0, 0, 0, 50000), (1, 0, 0, 10000)])).collect(), key=lambda r: r.cell_x)
    assert [r.z_score for r in rows] == [pytest.approx(-1.0), pytest.approx(1.0)]


def test_empty_cube(spark):
    cube = _cube(spark, [])
    assert score_cube(cube).count() == 0
    m = cell_moments(cube).first()
    assert (m.n, m.total, m.mean, m.stddev) == (0, 0, None, None)


def test_isolated_cells_count_in_moments_only(spark):
    cube = _cube(spark, [(0, 0, 0, 1), (1, 0, 0, 2), (50, 50, 50, 9)])
    local = occupied_neighborhoods(cube)
    assert local.count() == 3
    assert score_cube(cube).count() == 2
