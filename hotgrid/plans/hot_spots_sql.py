"""Plain SQL statements of the hot spot analysis, used to test the DataFrame plans.

They are written for an engine that holds the input tables as views under
their own names (DuckDB in the tests). They find neighbours by joining each
cell to the cube at its 26 offsets, a different method from the tile-local
aggregation of ``hotgrid.operators.neighbors``, so the two check each other.
"""

from __future__ import annotations


def _unrolled_p(a: str) -> str:
    """2 * (1 - Phi(a)) for a = |z| >= 0, the two expansions of ``hotgrid.functions.normal`` unrolled."""
    series = "1.0"
    for k in range(30, 0, -1):
        series = f"(1.0 + {a} * {a} / {2 * k + 1}.0 * {series})"
    fraction = a
    for k in range(40, 0, -1):
        fraction = f"({a} + {k}.0 / {fraction})"
    phi = f"(exp(-({a} * {a}) / 2.0) / sqrt(2.0 * pi()))"
    return f"CASE WHEN {a} < 3.0 THEN 1.0 - 2.0 * {phi} * {a} * {series} ELSE 2.0 * {phi} / {fraction} END"


P_OF_A = _unrolled_p("a")


def points_sql(ts: str = "dropoff_ts", lon: str = "dropoff_lon", lat: str = "dropoff_lat",
               weight: str = "CAST(passenger_count AS BIGINT)", source: str = "trips") -> str:
    nonnull = f"{ts} IS NOT NULL AND {lon} IS NOT NULL AND {lat} IS NOT NULL"
    if "passenger_count" in weight:
        nonnull += " AND passenger_count IS NOT NULL"
    return (
        f"SELECT {ts} AS ts, {lon} AS lon, {lat} AS lat, {weight} AS w FROM {source} WHERE {nonnull}"
    )


def cube_sql(points: str, cell: float = 0.001, step: int = 172800, origin: str = "2015-01-01 00:00:00",
             floor_binning: bool = False, extra: str = "", sum_type: str = "BIGINT") -> str:
    """Cube CTE body (cell_x, cell_y, time_step, value, trips) over a points query."""
    w = f"CAST({cell!r} AS DOUBLE)"
    d = f"(date_diff('minute', TIMESTAMP '{origin}', date_trunc('minute', ts)) * 60)"
    if floor_binning:
        cx = f"CAST(floor(lon / {w}) AS BIGINT)"
        cy = f"CAST(floor(lat / {w}) AS BIGINT)"
        ct = f"CAST(floor({d} / {step}.0) AS BIGINT)"
    else:
        qx, qy = f"CAST(trunc(lon / {w}) AS BIGINT)", f"CAST(trunc(lat / {w}) AS BIGINT)"
        qt = f"CAST(trunc({d} / {step}.0) AS BIGINT)"
        cx = f"CASE WHEN {qx} < 0 AND lon % {w} <> 0 THEN {qx} - 1 ELSE {qx} END"
        cy = f"CASE WHEN {qy} < 0 AND lat % {w} <> 0 THEN {qy} - 1 ELSE {qy} END"
        ct = f"CASE WHEN {qt} < 0 AND {d} % {step} <> 0 THEN {qt} - 1 ELSE {qt} END"
    return f"""
        SELECT {extra} cell_x, cell_y, time_step, CAST(sum(w) AS {sum_type}) AS value, count(*) AS trips
        FROM (
            SELECT {extra} {cx} AS cell_x, {cy} AS cell_y, {ct} AS time_step, w
            FROM ({points}) p
            WHERE abs(lon) BETWEEN 73.7 AND 74.25 AND abs(lat) BETWEEN 40.5 AND 40.9
        ) c
        GROUP BY ALL
    """


def moments_sql(cube: str = "cube", by: str = "", sum_type: str = "BIGINT") -> str:
    group = f"GROUP BY {by}" if by else ""
    sel = f"{by}," if by else ""
    square = "value * value" if sum_type == "DOUBLE" else "CAST(value AS HUGEINT) * value"
    return f"""
        SELECT {sel} count(*) AS n, CAST(coalesce(sum(value), 0) AS {sum_type}) AS total,
               CAST(sum(value) AS DOUBLE) / count(*) AS mean,
               sqrt(greatest(CAST(sum({square}) AS DOUBLE) / count(*)
                    - (CAST(sum(value) AS DOUBLE) / count(*)) * (CAST(sum(value) AS DOUBLE) / count(*)), 0)) AS stddev
        FROM {cube} {group}
    """


OFFSETS_SQL = (
    "SELECT CAST(x.range AS INTEGER) AS dx, CAST(y.range AS INTEGER) AS dy, CAST(t.range AS INTEGER) AS dt "
    "FROM range(-1, 2) x, range(-1, 2) y, range(-1, 2) t"
)


def local_sql(cube: str = "cube", by: str = "", sum_type: str = "BIGINT") -> str:
    """Every occupied cell with its occupied-neighbour count and sum (isolated cells included)."""
    keys = [b.strip() for b in by.split(",") if b.strip()]
    same = "".join(f" AND n.{b} = c.{b}" for b in keys)
    sel = "".join(f"c.{b}, " for b in keys)
    return f"""
        SELECT {sel} c.cell_x, c.cell_y, c.time_step, c.value,
               count(n.value) AS neighbor_count, CAST(coalesce(sum(n.value), 0) AS {sum_type}) AS neighbor_sum
        FROM {cube} c
        CROSS JOIN ({OFFSETS_SQL}) o
        LEFT JOIN {cube} n
          ON n.cell_x = c.cell_x + o.dx AND n.cell_y = c.cell_y + o.dy AND n.time_step = c.time_step + o.dt
         AND NOT (o.dx = 0 AND o.dy = 0 AND o.dt = 0){same}
        GROUP BY ALL
    """


def z_sql(k: str = "neighbor_count", a: str = "neighbor_sum") -> str:
    return (
        f"CASE WHEN stddev = 0 OR n <= 1 OR n * {k} - {k} * {k} <= 0 THEN NULL ELSE "
        f"({a} - {k} * mean) / (stddev * sqrt(CAST(n * {k} - {k} * {k} AS DOUBLE) / (n - 1))) END"
    )


def scored_cube_sql(cube: str, gi_star: bool = False, sum_type: str = "BIGINT", with_value: bool = False,
                    order: str = "z_score DESC NULLS LAST, cell_x, cell_y, time_step",
                    select: str = "cell_x, cell_y, time_step") -> str:
    """Scored, ranked cells of a cube query (cell_x, cell_y, time_step, value)."""
    k, a = ("(neighbor_count + 1)", "(neighbor_sum + value)") if gi_star else ("neighbor_count", "neighbor_sum")
    return f"""
        WITH cube AS ({cube}),
        mom AS ({moments_sql(sum_type=sum_type)}),
        loc AS (SELECT * FROM ({local_sql(sum_type=sum_type)}) WHERE neighbor_count > 0),
        z AS (SELECT loc.*, {z_sql(k, a)} AS z_score FROM loc, mom),
        za AS (SELECT *, abs(z_score) AS a FROM z)
        SELECT {select}, z_score, {P_OF_A} AS p_value{", value" if with_value else ""}
        FROM za ORDER BY {order}
    """


def hot_spots_sql(points: str | None = None, floor_binning: bool = False, cell: float = 0.001,
                  step: int = 172800, gi_star: bool = False, sum_type: str = "BIGINT",
                  with_value: bool = False) -> str:
    cube = cube_sql(points or points_sql(), cell, step, floor_binning=floor_binning, sum_type=sum_type)
    return scored_cube_sql(cube, gi_star, sum_type, with_value)


CUBE = cube_sql(points_sql())
SCORED = hot_spots_sql(with_value=True)

# Ranked hot spot cells of the default setting over every trips row.
HOT_SPOTS_SQL = hot_spots_sql()

# Every trips row reduced to its weighted drop-off point.
DROPOFF_POINTS_SQL = """
    SELECT trip_id, received_at, dropoff_ts AS ts, dropoff_lon AS lon, dropoff_lat AS lat,
           CAST(passenger_count AS BIGINT) AS weight
    FROM trips
"""

# Drop-off positions inside the absolute-value study box.
FILTER_STUDY_AREA_SQL = """
    SELECT trip_id, received_at, dropoff_lon, dropoff_lat FROM trips
    WHERE abs(dropoff_lon) BETWEEN 73.7 AND 74.25 AND abs(dropoff_lat) BETWEEN 40.5 AND 40.9
"""

_QX = "CAST(trunc(dropoff_lon / CAST(0.001 AS DOUBLE)) AS BIGINT)"
_QY = "CAST(trunc(dropoff_lat / CAST(0.001 AS DOUBLE)) AS BIGINT)"

# Truncating grid index of every non-null drop-off position.
ASSIGN_GRID_CELLS_SQL = f"""
    SELECT trip_id, received_at,
           CASE WHEN {_QX} < 0 AND dropoff_lon % CAST(0.001 AS DOUBLE) <> 0 THEN {_QX} - 1 ELSE {_QX} END AS cell_x,
           CASE WHEN {_QY} < 0 AND dropoff_lat % CAST(0.001 AS DOUBLE) <> 0 THEN {_QY} - 1 ELSE {_QY} END AS cell_y
    FROM trips WHERE dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
"""

_D = "(date_diff('minute', TIMESTAMP '2015-01-01 00:00:00', date_trunc('minute', dropoff_ts)) * 60)"
_QT = f"CAST(trunc({_D} / 172800.0) AS BIGINT)"

# Truncating 2-day step index of every drop-off time.
ASSIGN_TIME_STEPS_SQL = f"""
    SELECT trip_id, received_at,
           CASE WHEN {_QT} < 0 AND {_D} % 172800 <> 0 THEN {_QT} - 1 ELSE {_QT} END AS time_step
    FROM trips
"""

# The sparse cube of passenger sums.
BUILD_CUBE_SQL = f"SELECT cell_x, cell_y, time_step, value FROM ({CUBE})"

# The cube with its row counts, as persisted.
WRITE_CUBE_TABLE_SQL = f"SELECT cell_x, cell_y, time_step, value, trips FROM ({CUBE})"

# Global moments of the cube.
CELL_MOMENTS_SQL = f"WITH cube AS ({CUBE}) {moments_sql()}"

# 27 copies of every occupied cell, one per offset.
EXPAND_NEIGHBORHOOD_SQL = f"""
    WITH cube AS ({CUBE})
    SELECT c.cell_x + o.dx AS cell_x, c.cell_y + o.dy AS cell_y, c.time_step + o.dt AS time_step,
           o.dx, o.dy, o.dt, c.value
    FROM cube c CROSS JOIN ({OFFSETS_SQL}) o
"""

# Neighbour count and sum at every position within one step of an occupied cell.
NEIGHBOR_SUMS_SQL = f"""
    WITH cube AS ({CUBE}),
    pos AS (SELECT DISTINCT c.cell_x + o.dx AS cell_x, c.cell_y + o.dy AS cell_y, c.time_step + o.dt AS time_step
            FROM cube c CROSS JOIN ({OFFSETS_SQL}) o)
    SELECT p.cell_x, p.cell_y, p.time_step, any_value(me.value) AS value,
           count(n.value) AS neighbor_count, CAST(coalesce(sum(n.value), 0) AS BIGINT) AS neighbor_sum
    FROM pos p
    LEFT JOIN cube me ON me.cell_x = p.cell_x AND me.cell_y = p.cell_y AND me.time_step = p.time_step
    CROSS JOIN ({OFFSETS_SQL}) o
    LEFT JOIN cube n ON n.cell_x = p.cell_x + o.dx AND n.cell_y = p.cell_y + o.dy AND n.time_step = p.time_step + o.dt
         AND NOT (o.dx = 0 AND o.dy = 0 AND o.dt = 0)
    GROUP BY p.cell_x, p.cell_y, p.time_step
"""

# Occupied cells with their neighbour terms, isolated ones included.
KEEP_OCCUPIED_CELLS_SQL = f"WITH cube AS ({CUBE}) {local_sql()}"

# Occupied cells with at least one occupied neighbour.
DROP_ISOLATED_CELLS_SQL = f"WITH cube AS ({CUBE}) SELECT * FROM ({local_sql()}) WHERE neighbor_count > 0"

# The z-score of every cell with an occupied neighbour.
GETIS_ORD_SCORES_SQL = f"""
    WITH cube AS ({CUBE}), mom AS ({moments_sql()}),
    loc AS (SELECT * FROM ({local_sql()}) WHERE neighbor_count > 0)
    SELECT cell_x, cell_y, time_step, value, neighbor_count, neighbor_sum, {z_sql()} AS z_score FROM loc, mom
"""

# z-scores with their two-tailed p-values.
ADD_P_VALUES_SQL = f"SELECT cell_x, cell_y, time_step, z_score, p_value FROM ({HOT_SPOTS_SQL})"

# The scored cells with their rank.
SORT_BY_SCORE_SQL = f"""
    SELECT row_number() OVER (ORDER BY z_score DESC NULLS LAST, cell_x, cell_y, time_step) AS rank, *
    FROM ({HOT_SPOTS_SQL}) ORDER BY rank
"""

# The 100 hottest cells.
TOP_HOT_CELLS_SQL = f"SELECT CAST(rank AS INTEGER) AS rank, * EXCLUDE (rank) FROM ({SORT_BY_SCORE_SQL}) WHERE rank <= 100"

# Significant cold cells, coldest first.
COLD_SPOTS_SQL = f"""
    SELECT * FROM ({HOT_SPOTS_SQL}) WHERE z_score < 0 AND p_value < 0.05
    ORDER BY z_score, cell_x, cell_y, time_step
"""

# Cells significant at 90 percent or more, with kind and confidence.
SIGNIFICANT_HOT_SPOTS_SQL = f"""
    SELECT *, CASE WHEN z_score > 0 THEN 'hot' ELSE 'cold' END AS kind,
           CAST(CASE WHEN p_value < 0.01 THEN 99 WHEN p_value < 0.05 THEN 95 ELSE 90 END AS INTEGER) AS confidence
    FROM ({HOT_SPOTS_SQL}) WHERE p_value < 0.10
    ORDER BY z_score DESC NULLS LAST, cell_x, cell_y, time_step
"""

# Benjamini-Hochberg q-values at 5 percent.
FDR_HOT_SPOTS_SQL = f"""
    WITH s AS (SELECT * FROM ({HOT_SPOTS_SQL}) WHERE p_value IS NOT NULL),
    r AS (SELECT *, row_number() OVER (ORDER BY p_value, cell_x, cell_y, time_step) AS j, count(*) OVER () AS total FROM s),
    q AS (SELECT *, least(1.0, min(total * p_value / j) OVER (ORDER BY j ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS q_value FROM r)
    SELECT cell_x, cell_y, time_step, z_score, p_value, q_value FROM q WHERE q_value <= 0.05
    ORDER BY z_score DESC NULLS LAST, cell_x, cell_y, time_step
"""

# Cells and passengers per confidence band.
SIGNIFICANCE_BANDS_SQL = f"""
    SELECT CASE WHEN z_score IS NULL THEN 'undefined'
                WHEN p_value >= 0.10 OR z_score = 0 THEN 'not significant'
                ELSE (CASE WHEN z_score > 0 THEN 'hot ' ELSE 'cold ' END)
                     || (CASE WHEN p_value < 0.01 THEN '99' WHEN p_value < 0.05 THEN '95' ELSE '90' END) END AS band,
           count(*) AS cells, CAST(sum(value) AS BIGINT) AS passengers
    FROM ({SCORED}) GROUP BY 1
"""

# Hot steps per map cell.
HOT_SPOT_PERSISTENCE_SQL = f"""
    SELECT cell_x, cell_y, count(*) AS scored_steps,
           count(*) FILTER (WHERE z_score > 0 AND p_value < 0.05) AS hot_steps,
           min(time_step) FILTER (WHERE z_score > 0 AND p_value < 0.05) AS first_hot_step,
           max(time_step) FILTER (WHERE z_score > 0 AND p_value < 0.05) AS last_hot_step,
           max(z_score) AS max_z
    FROM ({HOT_SPOTS_SQL}) GROUP BY cell_x, cell_y
"""

# Mann-Kendall S per map cell, by the pairwise definition.
HOT_SPOT_TREND_SQL = f"""
    WITH s AS (SELECT * FROM ({HOT_SPOTS_SQL}) WHERE z_score IS NOT NULL),
    m AS (SELECT cell_x, cell_y, count(*) AS steps, min(time_step) AS first_step, max(time_step) AS last_step
          FROM s GROUP BY ALL HAVING count(*) >= 4),
    pairs AS (
        SELECT a.cell_x, a.cell_y,
               sum(CASE WHEN abs(b.z_score - a.z_score) <= 1e-9 * greatest(abs(a.z_score), abs(b.z_score)) THEN 0
                        ELSE sign(b.z_score - a.z_score) END) AS s_stat
        FROM s a JOIN s b ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y AND a.time_step < b.time_step
        GROUP BY ALL)
    SELECT m.cell_x, m.cell_y, steps, first_step, last_step, CAST(coalesce(s_stat, 0) AS BIGINT) AS s_stat
    FROM m LEFT JOIN pairs USING (cell_x, cell_y)
"""

# Each cube cell with its centred three-step moving sum and previous occupied step.
CELL_TIME_SERIES_SQL = f"""
    WITH cube AS ({CUBE})
    SELECT c.cell_x, c.cell_y, c.time_step, c.value,
           CAST((SELECT sum(o.value) FROM cube o WHERE o.cell_x = c.cell_x AND o.cell_y = c.cell_y
                 AND o.time_step BETWEEN c.time_step - 1 AND c.time_step + 1) AS BIGINT) AS moving_sum,
           (SELECT max(o.time_step) FROM cube o WHERE o.cell_x = c.cell_x AND o.cell_y = c.cell_y
                 AND o.time_step < c.time_step) AS prev_step
    FROM cube c
"""

# Global Moran's I over 26-neighbour links, from explicit pairs.
GLOBAL_MORANS_I_SQL = f"""
    WITH cube AS ({CUBE}), mom AS ({moments_sql()}),
    pairs AS (SELECT (c.value - mean) * (n.value - mean) AS cross_dev
              FROM cube c CROSS JOIN mom CROSS JOIN ({OFFSETS_SQL}) o
              JOIN cube n ON n.cell_x = c.cell_x + o.dx AND n.cell_y = c.cell_y + o.dy AND n.time_step = c.time_step + o.dt
              WHERE NOT (o.dx = 0 AND o.dy = 0 AND o.dt = 0)),
    dev AS (SELECT sum((value - mean) * (value - mean)) AS ss FROM cube, mom)
    SELECT (SELECT n FROM mom) AS n, (SELECT count(*) FROM pairs) AS links,
           CASE WHEN (SELECT count(*) FROM pairs) = 0 OR ss = 0 THEN NULL
                ELSE (SELECT n FROM mom) * 1.0 / (SELECT count(*) FROM pairs) * (SELECT sum(cross_dev) FROM pairs) / ss END AS morans_i
    FROM dev
"""

# Local Moran's I and quadrant of every cell with an occupied neighbour.
LOCAL_MORANS_I_SQL = f"""
    WITH cube AS ({CUBE}), mom AS ({moments_sql()}),
    loc AS (SELECT * FROM ({local_sql()}) WHERE neighbor_count > 0),
    l AS (SELECT loc.*, value - mean AS dev, neighbor_sum - neighbor_count * mean AS lag, stddev * stddev AS v FROM loc, mom)
    SELECT cell_x, cell_y, time_step, CASE WHEN v = 0 THEN NULL ELSE dev / v * lag END AS local_i,
           CASE WHEN dev > 0 AND lag > 0 THEN 'HH' WHEN dev < 0 AND lag < 0 THEN 'LL'
                WHEN dev > 0 AND lag < 0 THEN 'HL' WHEN dev < 0 AND lag > 0 THEN 'LH' ELSE 'none' END AS quadrant
    FROM l
"""

# Cells and passengers by value bucket and neighbour count.
CUBE_VALUE_HISTOGRAM_SQL = f"""
    WITH cube AS ({CUBE})
    SELECT CAST(CASE WHEN value = 0 THEN 0 ELSE length(bin(value)) END AS INTEGER) AS bucket,
           CAST(neighbor_count AS INTEGER) AS neighbor_count, count(*) AS cells, CAST(sum(value) AS BIGINT) AS passengers
    FROM ({local_sql()}) GROUP BY ALL
"""

# Variants of the flagship.
HOT_SPOTS_TEXTBOOK_GI_STAR_SQL = hot_spots_sql(gi_star=True)
HOT_SPOTS_FLOOR_BINNING_SQL = hot_spots_sql(floor_binning=True)
HOT_SPOTS_200M_TWO_HOURS_SQL = hot_spots_sql(cell=0.0025, step=7200)
HOT_SPOTS_PICKUPS_SQL = hot_spots_sql(points_sql("pickup_ts", "pickup_lon", "pickup_lat"))
HOT_SPOTS_TRIP_COUNTS_SQL = hot_spots_sql(points_sql(weight="CAST(1 AS BIGINT)"))
HOT_SPOTS_FARE_WEIGHTED_SQL = hot_spots_sql(points_sql(weight="total_amount"), sum_type="DOUBLE")
HOT_SPOTS_TIME_WINDOW_SQL = hot_spots_sql(points_sql(source=(
    "(SELECT * FROM trips WHERE dropoff_ts >= TIMESTAMP '2015-01-01' AND dropoff_ts < TIMESTAMP '2015-02-01')"
)))
DEDUPED_TRIPS = (
    "(SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at) = 1)"
)
HOT_SPOTS_DEDUPLICATED_SQL = hot_spots_sql(points_sql(source=DEDUPED_TRIPS))

_VENDOR_CUBE = f"""
    SELECT vendor_id, cell_x, cell_y, time_step, CAST(sum(w) AS BIGINT) AS value
    FROM (
        SELECT vendor_id, {_QX.replace('dropoff_lon', 'lon')} AS qx, {_QY.replace('dropoff_lat', 'lat')} AS qy,
               CASE WHEN qx < 0 AND lon % CAST(0.001 AS DOUBLE) <> 0 THEN qx - 1 ELSE qx END AS cell_x,
               CASE WHEN qy < 0 AND lat % CAST(0.001 AS DOUBLE) <> 0 THEN qy - 1 ELSE qy END AS cell_y,
               CASE WHEN {_QT.replace('dropoff_ts', 'ts')} < 0 AND {_D.replace('dropoff_ts', 'ts')} % 172800 <> 0
                    THEN {_QT.replace('dropoff_ts', 'ts')} - 1 ELSE {_QT.replace('dropoff_ts', 'ts')} END AS time_step, w
        FROM (SELECT vendor_id, dropoff_ts AS ts, dropoff_lon AS lon, dropoff_lat AS lat, CAST(passenger_count AS BIGINT) AS w
              FROM trips WHERE dropoff_ts IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
                AND passenger_count IS NOT NULL)
        WHERE abs(lon) BETWEEN 73.7 AND 74.25 AND abs(lat) BETWEEN 40.5 AND 40.9)
    GROUP BY ALL
"""


def grouped_scores_sql(cube: str, group: str, order: str) -> str:
    """Scored cells of a cube with a group column: own moments and neighbours per group."""
    return f"""
        WITH cube AS ({cube}),
        mom AS ({moments_sql(by=group)}),
        loc AS (SELECT * FROM ({local_sql(by=group)}) WHERE neighbor_count > 0),
        z AS (SELECT loc.*, {z_sql()} AS z_score FROM loc JOIN mom USING ({group})),
        za AS (SELECT *, abs(z_score) AS a FROM z)
        SELECT {group}, cell_x, cell_y, time_step, z_score, {P_OF_A} AS p_value
        FROM za ORDER BY {order}
    """


# One analysis per vendor.
HOT_SPOTS_BY_VENDOR_SQL = grouped_scores_sql(
    _VENDOR_CUBE, "vendor_id", "vendor_id, z_score DESC NULLS LAST, cell_x, cell_y, time_step"
)

_SWEPT_CUBE = """
    SELECT grid_id, cell_x, cell_y, time_step, CAST(sum(w) AS BIGINT) AS value
    FROM (
        SELECT grid_id, w,
               CASE WHEN qx < 0 AND lon % cell <> 0 THEN qx - 1 ELSE qx END AS cell_x,
               CASE WHEN qy < 0 AND lat % cell <> 0 THEN qy - 1 ELSE qy END AS cell_y,
               CASE WHEN qt < 0 AND d % step <> 0 THEN qt - 1 ELSE qt END AS time_step
        FROM (
            SELECT g.grid_id, CAST(g.cell_size_deg AS DOUBLE) AS cell, g.step_seconds AS step, t.lon, t.lat, t.w,
                   CAST(trunc(t.lon / g.cell_size_deg) AS BIGINT) AS qx, CAST(trunc(t.lat / g.cell_size_deg) AS BIGINT) AS qy,
                   date_diff('minute', date_trunc('minute', g.origin_ts), date_trunc('minute', t.ts)) * 60 AS d,
                   CAST(trunc((date_diff('minute', date_trunc('minute', g.origin_ts), date_trunc('minute', t.ts)) * 60)
                              / CAST(g.step_seconds AS DOUBLE)) AS BIGINT) AS qt
            FROM (SELECT dropoff_ts AS ts, dropoff_lon AS lon, dropoff_lat AS lat, CAST(passenger_count AS BIGINT) AS w
                  FROM trips WHERE dropoff_ts IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
                    AND passenger_count IS NOT NULL) t
            CROSS JOIN study_grids g
            WHERE abs(t.lon) BETWEEN g.min_abs_lon AND g.max_abs_lon AND abs(t.lat) BETWEEN g.min_abs_lat AND g.max_abs_lat))
    GROUP BY ALL
"""

# One analysis per study_grids setting.
HOT_SPOTS_GRID_SWEEP_SQL = grouped_scores_sql(
    _SWEPT_CUBE, "grid_id", "grid_id, z_score DESC NULLS LAST, cell_x, cell_y, time_step"
)

# Cube size, moments and isolated share per setting.
GRID_RESOLUTION_SUMMARY_SQL = f"""
    WITH cube AS ({_SWEPT_CUBE}), mom AS ({moments_sql(by="grid_id")}),
    loc AS ({local_sql(by="grid_id")}),
    iso AS (SELECT grid_id, count(*) FILTER (WHERE neighbor_count = 0) AS isolated FROM loc GROUP BY grid_id)
    SELECT grid_id, n AS cells, mean, stddev, isolated, n - isolated AS scored FROM mom JOIN iso USING (grid_id)
"""

# Points, in-box points, passengers, cells and the largest cell per step.
STEP_SUMMARY_SQL = f"""
    WITH p AS (
        SELECT CASE WHEN {_QT} < 0 AND {_D} % 172800 <> 0 THEN {_QT} - 1 ELSE {_QT} END AS time_step,
               abs(dropoff_lon) BETWEEN 73.7 AND 74.25 AND abs(dropoff_lat) BETWEEN 40.5 AND 40.9 AS inside,
               CASE WHEN {_QX} < 0 AND dropoff_lon % CAST(0.001 AS DOUBLE) <> 0 THEN {_QX} - 1 ELSE {_QX} END AS cell_x,
               CASE WHEN {_QY} < 0 AND dropoff_lat % CAST(0.001 AS DOUBLE) <> 0 THEN {_QY} - 1 ELSE {_QY} END AS cell_y,
               CAST(passenger_count AS BIGINT) AS w
        FROM trips WHERE dropoff_ts IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
          AND passenger_count IS NOT NULL),
    c AS (SELECT time_step, cell_x, cell_y, sum(w) AS value FROM p WHERE inside GROUP BY ALL),
    s AS (SELECT time_step, count(*) AS points, count(*) FILTER (WHERE inside) AS in_box,
                 CAST(coalesce(sum(w) FILTER (WHERE inside), 0) AS BIGINT) AS passengers FROM p GROUP BY ALL)
    SELECT s.time_step, s.points, s.in_box, s.passengers, count(c.value) AS cells, CAST(max(c.value) AS BIGINT) AS max_value
    FROM s LEFT JOIN c USING (time_step) GROUP BY ALL
"""

# Connected space-time clusters of significant hot cells, from the transitive closure of links.
HOT_SPOT_CLUSTERS_SQL = f"""
    WITH RECURSIVE hot AS (SELECT cell_x, cell_y, time_step, value FROM ({SCORED}) WHERE z_score > 0 AND p_value < 0.05),
    links AS (
        SELECT a.cell_x AS ax, a.cell_y AS ay, a.time_step AS at, b.cell_x AS bx, b.cell_y AS b_y, b.time_step AS bt
        FROM hot a JOIN hot b
          ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.time_step - b.time_step) <= 1),
    reach(x, y, t, rx, ry, rt) AS (
        SELECT cell_x, cell_y, time_step, cell_x, cell_y, time_step FROM hot
        UNION
        SELECT r.x, r.y, r.t, l.bx, l.b_y, l.bt FROM reach r JOIN links l ON l.ax = r.rx AND l.ay = r.ry AND l.at = r.rt),
    named AS (SELECT x, y, t, min(struct_pack(cx := rx, cy := ry, ct := rt)) AS n FROM reach GROUP BY x, y, t),
    members AS (SELECT n.x, n.y, n.t, n.n, h.value FROM named n JOIN hot h ON h.cell_x = n.x AND h.cell_y = n.y AND h.time_step = n.t),
    summary AS (SELECT n, count(*) AS cluster_cells, CAST(sum(value) AS BIGINT) AS cluster_value FROM members GROUP BY n)
    SELECT m.x AS cell_x, m.y AS cell_y, m.t AS time_step, m.n.cx AS cluster_x, m.n.cy AS cluster_y, m.n.ct AS cluster_t,
           s.cluster_cells, s.cluster_value
    FROM members m JOIN summary s ON s.n = m.n
"""


def _index(value: str, width: float) -> str:
    """Cell index of a coordinate, truncated toward zero, one less if negative and inexact."""
    w = f"CAST({width!r} AS DOUBLE)"
    q = f"CAST(trunc({value} / {w}) AS BIGINT)"
    return f"CASE WHEN {q} < 0 AND {value} % {w} <> 0 THEN {q} - 1 ELSE {q} END"


def _in_box(lon: str, lat: str) -> str:
    return f"abs({lon}) BETWEEN 73.7 AND 74.25 AND abs({lat}) BETWEEN 40.5 AND 40.9"


# Squares that hold at most a thousandth of all drop-offs, or a single cell, and whose parent holds more.
ADAPTIVE_GRID_SQL = f"""
    WITH RECURSIVE c AS (SELECT {_index('dropoff_lon', 0.001)} AS x, {_index('dropoff_lat', 0.001)} AS y, passenger_count AS p
                         FROM {DEDUPED_TRIPS} WHERE {_in_box('dropoff_lon', 'dropoff_lat')}),
    s AS (SELECT CAST(l.range AS INTEGER) AS level, x >> CAST(l.range AS INTEGER) AS square_x, y >> CAST(l.range AS INTEGER) AS square_y,
                 count(*) AS trips, CAST(coalesce(sum(p), 0) AS BIGINT) AS passengers
          FROM c CROSS JOIN range(11) l GROUP BY ALL),
    big AS (SELECT level, square_x, square_y FROM s WHERE trips * 1000 > (SELECT count(*) FROM c))
    SELECT s.*, trips / pow(4.0, level) AS density FROM s
    WHERE (level = 0 OR (level, square_x, square_y) NOT IN (SELECT (level, square_x, square_y) FROM big))
      AND (level = 10 OR (level + 1, square_x >> 1, square_y >> 1) IN (SELECT (level, square_x, square_y) FROM big))
"""

# Links between pickup and drop-off cells, scored by the links around them.
HOT_TRIP_FLOWS_SQL = f"""
    WITH cube AS (SELECT {_index('pickup_lon', 0.01)} AS pickup_x, {_index('pickup_lat', 0.01)} AS pickup_y,
                         {_index('dropoff_lon', 0.01)} AS dropoff_x, {_index('dropoff_lat', 0.01)} AS dropoff_y, CAST(sum(passenger_count) AS BIGINT) AS value
                  FROM trips WHERE passenger_count IS NOT NULL AND {_in_box('pickup_lon', 'pickup_lat')} AND {_in_box('dropoff_lon', 'dropoff_lat')}
                  GROUP BY ALL),
    local AS (SELECT c.*, count(*) - 1 AS neighbor_count, sum(n.value) - c.value AS neighbor_sum
              FROM cube c JOIN cube n ON n.pickup_x BETWEEN c.pickup_x - 1 AND c.pickup_x + 1 AND n.pickup_y BETWEEN c.pickup_y - 1 AND c.pickup_y + 1
                   AND n.dropoff_x BETWEEN c.dropoff_x - 1 AND c.dropoff_x + 1 AND n.dropoff_y BETWEEN c.dropoff_y - 1 AND c.dropoff_y + 1
              GROUP BY c.pickup_x, c.pickup_y, c.dropoff_x, c.dropoff_y, c.value),
    scored AS (SELECT *, {z_sql()} AS z_score FROM local CROSS JOIN ({moments_sql()}) WHERE neighbor_count > 0)
    SELECT pickup_x, pickup_y, dropoff_x, dropoff_y, value AS passengers, neighbor_count, z_score, {P_OF_A} AS p_value
    FROM (SELECT *, abs(z_score) AS a FROM scored)
"""


_SIDE = "(256 << CAST(z.range AS BIGINT))"
_PIXELS = f"""
    SELECT CAST(z.range AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * {_SIDE}) AS BIGINT) AS x,
           CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * {_SIDE}) AS BIGINT) AS y, w
    FROM ({points_sql()}) CROSS JOIN range(10, 17) z WHERE {_in_box('lon', 'lat')}
"""
# Drop-offs per pixel of the web map, at every zoom.
HEAT_MAP_TILES_SQL = f"""
    SELECT zoom, x // 256 AS tile_x, y // 256 AS tile_y, CAST(x % 256 AS INTEGER) AS pixel_x, CAST(y % 256 AS INTEGER) AS pixel_y,
           count(*) AS trips, CAST(sum(w) AS BIGINT) AS passengers FROM ({_PIXELS}) GROUP BY ALL
"""
