"""Each job against its SQL statement over the same tables, at the middle scale."""

import math
from datetime import date, datetime

import pytest

from hotgrid.plans import hot_spots_sql, jobs, trips_sql

CASES = {
    "hot_spots": hot_spots_sql.HOT_SPOTS_SQL,
    "build_cube": hot_spots_sql.BUILD_CUBE_SQL,
    "cell_moments": hot_spots_sql.CELL_MOMENTS_SQL,
    "neighbor_sums": hot_spots_sql.NEIGHBOR_SUMS_SQL,
    "getis_ord_scores": hot_spots_sql.GETIS_ORD_SCORES_SQL,
    "fdr_hot_spots": hot_spots_sql.FDR_HOT_SPOTS_SQL,
    "hot_spot_trend": hot_spots_sql.HOT_SPOT_TREND_SQL,
    "global_morans_i": hot_spots_sql.GLOBAL_MORANS_I_SQL,
    "cell_time_series": hot_spots_sql.CELL_TIME_SERIES_SQL,
    "hot_spots_textbook_gi_star": hot_spots_sql.HOT_SPOTS_TEXTBOOK_GI_STAR_SQL,
    "hot_spots_floor_binning": hot_spots_sql.HOT_SPOTS_FLOOR_BINNING_SQL,
    "hot_spots_fare_weighted": hot_spots_sql.HOT_SPOTS_FARE_WEIGHTED_SQL,
    "hot_spots_after_updates": trips_sql.HOT_SPOTS_AFTER_UPDATES_SQL,
    "merge_trip_updates": trips_sql.MERGE_TRIP_UPDATES_SQL,
    "maintain_corrected_cube": trips_sql.MAINTAIN_CORRECTED_CUBE_SQL,
    "trip_quality_report": trips_sql.TRIP_QUALITY_REPORT_SQL,
    "validate_trips": trips_sql.VALIDATE_TRIPS_SQL,
    "trip_duration_by_zone": trips_sql.TRIP_DURATION_BY_ZONE_SQL,
    "assign_zones": trips_sql.ASSIGN_ZONES_SQL,
    "taxi_shifts": trips_sql.TAXI_SHIFTS_SQL,
    "unusual_zone_days": trips_sql.UNUSUAL_ZONE_DAYS_SQL,
    "hot_spot_map_layer": trips_sql.HOT_SPOT_MAP_LAYER_SQL,
    "load_trip_files": trips_sql.LOAD_TRIP_FILES_SQL,
    "zone_hot_spots": trips_sql.ZONE_HOT_SPOTS_SQL,
    "drop_header_lines": trips_sql.DROP_HEADER_LINES_SQL,
    "hot_spots_by_vendor": hot_spots_sql.HOT_SPOTS_BY_VENDOR_SQL,
    "hot_spot_clusters": hot_spots_sql.HOT_SPOT_CLUSTERS_SQL,
    "hot_spots_grid_sweep": hot_spots_sql.HOT_SPOTS_GRID_SWEEP_SQL,
    "heat_map_tiles": hot_spots_sql.HEAT_MAP_TILES_SQL,
    "adaptive_grid": hot_spots_sql.ADAPTIVE_GRID_SQL,
    "hot_trip_flows": hot_spots_sql.HOT_TRIP_FLOWS_SQL,
    "top_hot_cells": hot_spots_sql.TOP_HOT_CELLS_SQL,
    "cold_spots": hot_spots_sql.COLD_SPOTS_SQL,
    "significant_hot_spots": hot_spots_sql.SIGNIFICANT_HOT_SPOTS_SQL,
    "significance_bands": hot_spots_sql.SIGNIFICANCE_BANDS_SQL,
    "hot_spot_persistence": hot_spots_sql.HOT_SPOT_PERSISTENCE_SQL,
    "local_morans_i": hot_spots_sql.LOCAL_MORANS_I_SQL,
    "hot_spots_200m_two_hours": hot_spots_sql.HOT_SPOTS_200M_TWO_HOURS_SQL,
    "hot_spots_pickups": hot_spots_sql.HOT_SPOTS_PICKUPS_SQL,
    "hot_spots_trip_counts": hot_spots_sql.HOT_SPOTS_TRIP_COUNTS_SQL,
    "hot_spots_time_window": hot_spots_sql.HOT_SPOTS_TIME_WINDOW_SQL,
    "cube_value_histogram": hot_spots_sql.CUBE_VALUE_HISTOGRAM_SQL,
    "late_arrivals": trips_sql.LATE_ARRIVALS_SQL,
    "idle_time_between_trips": trips_sql.IDLE_TIME_BETWEEN_TRIPS_SQL,
    "taxi_activity": trips_sql.TAXI_ACTIVITY_SQL,
    "vendor_day_share": trips_sql.VENDOR_DAY_SHARE_SQL,
    "zone_day_counts": trips_sql.ZONE_DAY_COUNTS_SQL,
    "od_zone_flows": trips_sql.OD_ZONE_FLOWS_SQL,
    "airport_share_by_day": trips_sql.AIRPORT_SHARE_BY_DAY_SQL,
    "hot_cells_by_zone": trips_sql.HOT_CELLS_BY_ZONE_SQL,
    "grid_resolution_summary": hot_spots_sql.GRID_RESOLUTION_SUMMARY_SQL,
    "step_summary": hot_spots_sql.STEP_SUMMARY_SQL,
    "line_quality_report": trips_sql.LINE_QUALITY_REPORT_SQL,
    "quarantine_trip_lines": trips_sql.QUARANTINE_TRIP_LINES_SQL,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if type(v) is date:  # pandas has dates as midnights
        return datetime(v.year, v.month, v.day)
    return v


def _rows(records, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in records]


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    got_df = getattr(jobs, f"{name}_job")(spark, tables)
    cols = got_df.columns
    got = _rows([r.asDict() for r in got_df.collect()], cols)
    exp_df = duck("sf0.01").sql(CASES[name]).df()
    assert list(exp_df.columns) == cols
    exp = _rows(exp_df.to_dict("records"), cols)
    assert len(got) == len(exp)
    floats = [i for i, c in enumerate(cols) if any(isinstance(r[i], float) for r in exp + got)]
    keyed = lambda rows: sorted(rows, key=lambda r: tuple((x is None, str(x)) for i, x in enumerate(r) if i not in floats))
    for g, e in zip(keyed(got), keyed(exp)):
        for i, (a, b) in enumerate(zip(g, e)):
            if i in floats and a is not None and b is not None:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (name, cols[i], g, e)
            else:
                assert a == b or str(a) == str(b), (name, cols[i], g, e)
