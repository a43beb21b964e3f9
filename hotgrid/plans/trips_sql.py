"""Plain SQL statements of the trip feed, fleet and zone reports, used to test the DataFrame jobs.

Written for an engine that holds the input tables as views under their own
names (DuckDB in the tests).
"""

from __future__ import annotations

from hotgrid.plans.hot_spots_sql import DEDUPED_TRIPS, SCORED, cube_sql, hot_spots_sql, points_sql, scored_cube_sql


def seconds_between(a: str, b: str) -> str:
    """Whole seconds from a to b, truncated toward zero."""
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 1000000.0) AS BIGINT)"


# One row per trip_id: its earliest delivery.
DEDUPE_TRIPS_SQL = f"SELECT * FROM {DEDUPED_TRIPS}"

_CHANGES = """
    (SELECT DISTINCT ON (change_id) change_id, trip_id, changed_at, passenger_count, dropoff_lon, dropoff_lat, fare_amount,
            CASE WHEN lower(trim(op)) = 'upsert' THEN 'update' ELSE lower(trim(op)) END AS op
     FROM trip_updates)
"""


def _last_set(col: str) -> str:
    return (
        f"arg_max({col}, (changed_at, change_id)) FILTER (WHERE op = 'update' AND {col} IS NOT NULL) AS new_{col}"
    )


# Deduplicated trips with the corrections feed applied and deleted trips removed.
MERGED_TRIPS = f"""
    (WITH ch AS (SELECT * FROM {_CHANGES} WHERE op IN ('update', 'delete')),
     eff AS (SELECT trip_id, bool_or(op = 'delete') AS deleted,
                    count(DISTINCT change_id) FILTER (WHERE op = 'update') AS changes_applied,
                    {_last_set('passenger_count')}, {_last_set('dropoff_lon')},
                    {_last_set('dropoff_lat')}, {_last_set('fare_amount')}
             FROM ch GROUP BY trip_id)
     SELECT t.* REPLACE (coalesce(e.new_passenger_count, t.passenger_count) AS passenger_count,
                         coalesce(e.new_dropoff_lon, t.dropoff_lon) AS dropoff_lon,
                         coalesce(e.new_dropoff_lat, t.dropoff_lat) AS dropoff_lat,
                         coalesce(e.new_fare_amount, t.fare_amount) AS fare_amount),
            coalesce(e.changes_applied, 0) AS changes_applied
     FROM {DEDUPED_TRIPS} t LEFT JOIN eff e USING (trip_id)
     WHERE NOT coalesce(e.deleted, false))
"""

MERGE_TRIP_UPDATES_SQL = (
    f"SELECT trip_id, passenger_count, dropoff_lon, dropoff_lat, fare_amount, changes_applied FROM {MERGED_TRIPS}"
)

# The flagship over the corrected trips.
HOT_SPOTS_AFTER_UPDATES_SQL = hot_spots_sql(points_sql(source=MERGED_TRIPS))

# The cube of the corrected trips, as if built at once.
MAINTAIN_CORRECTED_CUBE_SQL = cube_sql(points_sql(source=MERGED_TRIPS))

_IN_BOX = "abs(dropoff_lon) BETWEEN 73.7 AND 74.25 AND abs(dropoff_lat) BETWEEN 40.5 AND 40.9"
_CHECKS = {
    "null_dropoff_position": "dropoff_lon IS NULL OR dropoff_lat IS NULL",
    "zero_dropoff_position": "dropoff_lon = 0 AND dropoff_lat = 0",
    "outside_study_box": f"dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL AND NOT (dropoff_lon = 0 AND dropoff_lat = 0) AND NOT ({_IN_BOX})",
    "mirrored_position": f"({_IN_BOX}) AND (dropoff_lon > 0 OR dropoff_lat < 0)",
    "null_passengers": "passenger_count IS NULL",
    "zero_passengers": "passenger_count = 0",
    "over_six_passengers": "passenger_count > 6",
    "dropoff_before_pickup": "dropoff_ts < pickup_ts",
    "over_24_hours": f"{seconds_between('pickup_ts', 'dropoff_ts')} > 86400",
    "outside_span": "NOT (dropoff_ts >= TIMESTAMP '2014-11-01' AND dropoff_ts < TIMESTAMP '2015-03-01')",
    "negative_total": "total_amount < 0",
}

# Rows failing each data quality check.
TRIP_QUALITY_REPORT_SQL = " UNION ALL ".join(
    ["SELECT 'repeated_delivery' AS check, count(*) - count(DISTINCT trip_id) AS rows FROM trips"]
    + [f"SELECT '{k}', count(*) FILTER (WHERE coalesce({v}, false)) FROM trips" for k, v in _CHECKS.items()]
)

_REASONS = {
    "dropoff_before_pickup": _CHECKS["dropoff_before_pickup"],
    "null_dropoff_position": _CHECKS["null_dropoff_position"],
    "null_passengers": _CHECKS["null_passengers"],
    "outside_span": _CHECKS["outside_span"],
    "outside_study_box": _CHECKS["outside_study_box"],
    "zero_dropoff_position": _CHECKS["zero_dropoff_position"],
}

# Rejected trip rows with their sorted reasons.
VALIDATE_TRIPS_SQL = f"""
    SELECT trip_id, received_at, reasons FROM (
        SELECT trip_id, received_at,
               list_filter([{", ".join(f"CASE WHEN coalesce({v}, false) THEN '{k}' END" for k, v in _REASONS.items())}],
                           lambda x: x IS NOT NULL) AS reasons
        FROM trips)
    WHERE len(reasons) > 0
"""

# Arrival delays per day of arrival.
LATE_ARRIVALS_SQL = f"""
    SELECT CAST(received_at AS DATE) AS day, count(*) AS rows,
           count(*) FILTER (WHERE {seconds_between('dropoff_ts', 'received_at')} > 3600) AS late,
           count(*) FILTER (WHERE {seconds_between('dropoff_ts', 'received_at')} > 172800) AS very_late,
           count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS stored,
           max({seconds_between('dropoff_ts', 'received_at')}) AS max_delay
    FROM trips GROUP BY 1
"""

# Wait of each vehicle since its previous drop-off.
IDLE_TIME_BETWEEN_TRIPS_SQL = f"""
    SELECT trip_id, taxi_id, {seconds_between('prev_dropoff', 'pickup_ts')} AS idle_seconds, prev_dropoff_zone_id
    FROM (SELECT *, lag(dropoff_ts) OVER w AS prev_dropoff, lag(dropoff_zone_id) OVER w AS prev_dropoff_zone_id,
                 lag(trip_id) OVER w AS prev_trip
          FROM {DEDUPED_TRIPS} WHERE taxi_id IS NOT NULL
          WINDOW w AS (PARTITION BY taxi_id ORDER BY pickup_ts, trip_id))
    WHERE prev_trip IS NOT NULL
"""

# Working shifts of each vehicle.
TAXI_SHIFTS_SQL = f"""
    WITH t AS (SELECT *, lag(dropoff_ts) OVER w AS prev_dropoff FROM {DEDUPED_TRIPS} WHERE taxi_id IS NOT NULL
               WINDOW w AS (PARTITION BY taxi_id ORDER BY pickup_ts, trip_id)),
    s AS (SELECT *, sum(CASE WHEN prev_dropoff IS NULL OR {seconds_between('prev_dropoff', 'pickup_ts')} > 14400
                             THEN 1 ELSE 0 END) OVER (PARTITION BY taxi_id ORDER BY pickup_ts, trip_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no FROM t)
    SELECT taxi_id, CAST(shift_no AS INTEGER) AS shift_no, min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end,
           count(*) AS trips, sum(total_amount) AS revenue
    FROM s GROUP BY taxi_id, shift_no
"""

# Per vehicle totals with attributes.
TAXI_ACTIVITY_SQL = f"""
    SELECT x.taxi_id, x.medallion, lower(trim(x.fuel_type)) AS fuel,
           count(t.trip_id) AS trips, CAST(coalesce(sum(t.passenger_count), 0) AS BIGINT) AS passengers,
           coalesce(sum(t.total_amount), 0.0) AS revenue, min(t.pickup_ts) AS first_pickup, max(t.dropoff_ts) AS last_dropoff
    FROM taxis x LEFT JOIN {DEDUPED_TRIPS} t ON t.taxi_id = x.taxi_id
    GROUP BY x.taxi_id, x.medallion, x.fuel_type
"""

# Daily trips, passengers and share per vendor.
VENDOR_DAY_SHARE_SQL = f"""
    SELECT day, vendor_id, trips, passengers, trips * 1.0 / sum(trips) OVER (PARTITION BY day) AS share FROM (
        SELECT CAST(dropoff_ts AS DATE) AS day, vendor_id, count(*) AS trips,
               CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers
        FROM {DEDUPED_TRIPS} GROUP BY ALL)
"""

_DURATIONS = f"""
    (SELECT dropoff_zone_id, {seconds_between('pickup_ts', 'dropoff_ts')} AS duration
     FROM {DEDUPED_TRIPS} WHERE dropoff_zone_id IS NOT NULL)
"""

# Exact trip duration statistics per drop-off zone.
TRIP_DURATION_BY_ZONE_SQL = f"""
    SELECT dropoff_zone_id, count(*) AS trips, avg(duration) AS mean_seconds,
           quantile_cont(duration, 0.5) AS median_seconds, max(duration) AS max_seconds
    FROM {_DURATIONS} WHERE duration BETWEEN 0 AND 86400 GROUP BY 1
"""

# Zone of each drop-off by rectangle containment.
ASSIGN_ZONES_SQL = """
    SELECT t.trip_id, t.received_at,
           (SELECT min(z.zone_id) FROM zones z WHERE z.min_lon <= t.dropoff_lon AND t.dropoff_lon <= z.max_lon
                AND z.min_lat <= t.dropoff_lat AND t.dropoff_lat <= z.max_lat) AS zone_id,
           t.dropoff_zone_id AS reported_zone_id
    FROM trips t
"""
ASSIGN_ZONES_SQL = f"""
    SELECT *, CASE WHEN zone_id IS NOT NULL AND reported_zone_id IS NOT NULL THEN zone_id = reported_zone_id END AS agrees
    FROM ({ASSIGN_ZONES_SQL})
"""

# Daily drop-offs per zone with names.
ZONE_DAY_COUNTS_SQL = f"""
    SELECT d.zone_id, d.day, z.borough, z.zone_name, d.trips, d.passengers, d.revenue FROM (
        SELECT dropoff_zone_id AS zone_id, CAST(dropoff_ts AS DATE) AS day, count(*) AS trips,
               CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers, sum(total_amount) AS revenue
        FROM {DEDUPED_TRIPS} WHERE dropoff_zone_id IS NOT NULL GROUP BY ALL) d
    LEFT JOIN zones z USING (zone_id)
"""

# Origin-destination matrix between reported zones.
OD_ZONE_FLOWS_SQL = f"""
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips,
           CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
           avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_total
    FROM {DEDUPED_TRIPS} WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL GROUP BY ALL
"""

# Daily airport share of drop-offs.
AIRPORT_SHARE_BY_DAY_SQL = f"""
    SELECT CAST(t.dropoff_ts AS DATE) AS day, count(*) AS trips,
           count(*) FILTER (WHERE z.service_zone = 'Airports') AS airport_trips,
           count(*) FILTER (WHERE z.service_zone = 'Airports') * 1.0 / count(*) AS share
    FROM {DEDUPED_TRIPS} t LEFT JOIN zones z ON z.zone_id = t.dropoff_zone_id
    WHERE CAST(t.dropoff_ts AS DATE) BETWEEN DATE '2014-11-01' AND DATE '2015-02-28'
    GROUP BY 1
"""

# Zones containing the centres of hot cells.
HOT_CELLS_BY_ZONE_SQL = f"""
    WITH hot AS (SELECT * FROM ({SCORED}) WHERE z_score > 0 AND p_value < 0.05),
    placed AS (SELECT h.*, (SELECT min(z.zone_id) FROM zones z
                            WHERE z.min_lon <= (h.cell_x + 0.5) * 0.001 AND (h.cell_x + 0.5) * 0.001 <= z.max_lon
                              AND z.min_lat <= (h.cell_y + 0.5) * 0.001 AND (h.cell_y + 0.5) * 0.001 <= z.max_lat) AS zone_id
               FROM hot h)
    SELECT p.zone_id, z.zone_name, count(*) AS hot_cells, count(DISTINCT p.time_step) AS hot_steps, max(p.z_score) AS max_z
    FROM placed p LEFT JOIN zones z USING (zone_id) WHERE p.zone_id IS NOT NULL GROUP BY ALL
"""

# Zone-days whose drop-offs are far from the weekday's median, over every date and zone of the span.
UNUSUAL_ZONE_DAYS_SQL = f"""
    WITH t AS (SELECT dropoff_zone_id AS zone_id, CAST(dropoff_ts AS DATE) AS day FROM {DEDUPED_TRIPS}
               WHERE dropoff_zone_id IS NOT NULL AND received_at BETWEEN dropoff_ts AND dropoff_ts + INTERVAL 30 DAY),
    days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM t),
    counted AS (SELECT z.zone_id, d.day, count(t.day) AS trips
                FROM (SELECT DISTINCT zone_id FROM t) z CROSS JOIN days d LEFT JOIN t ON t.zone_id = z.zone_id AND t.day = d.day
                GROUP BY ALL),
    usual AS (SELECT *, CAST(median(trips) OVER (PARTITION BY zone_id, dayofweek(day)) AS DOUBLE) AS usual FROM counted)
    SELECT * FROM (SELECT *, (trips - usual) / sqrt(greatest(usual, 1)) AS score FROM usual) WHERE abs(score) >= 3
"""

# Significant hot cells as rectangles with their period and the zone of their centre.
HOT_SPOT_MAP_LAYER_SQL = f"""
    WITH hot AS (SELECT * FROM ({SCORED}) WHERE z_score > 0 AND p_value < 0.05)
    SELECT cell_x, cell_y, time_step, cell_x * 0.001::DOUBLE AS west, cell_y * 0.001::DOUBLE AS south,
           (cell_x + 1) * 0.001::DOUBLE AS east, (cell_y + 1) * 0.001::DOUBLE AS north,
           CASE time_step WHEN 0 THEN TIMESTAMP '2014-12-30 00:01:00'
                          ELSE TIMESTAMP '2015-01-01' + to_days(CAST(2 * time_step AS INTEGER)) END AS starts_at,
           CASE time_step WHEN -1 THEN TIMESTAMP '2014-12-30 00:01:00'
                          ELSE TIMESTAMP '2015-01-03' + to_days(CAST(2 * time_step AS INTEGER)) END AS ends_at,
           value AS passengers, z_score,
           (SELECT arg_min(z.zone_name, z.zone_id) FROM zones z
            WHERE z.min_lon <= (cell_x + 0.5) * 0.001 AND (cell_x + 0.5) * 0.001 <= z.max_lon
              AND z.min_lat <= (cell_y + 0.5) * 0.001 AND (cell_y + 0.5) * 0.001 <= z.max_lat) AS zone_name
    FROM hot
"""

# Lines without the header and its copies.
DROP_HEADER_LINES_SQL = """
    SELECT file_name, line_no, line FROM trip_lines
    WHERE line IS DISTINCT FROM (SELECT line FROM trip_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)
"""

# Lines of positive length.
DROP_EMPTY_LINES_SQL = "SELECT file_name, line_no, line FROM trip_lines WHERE length(line) > 0"

# The hot spot statistic over (zone, 2-day step) cells on the 20-column zone grid.
ZONE_HOT_SPOTS_SQL = scored_cube_sql(
    """
    SELECT CAST(cell_x AS BIGINT) AS cell_x, CAST(cell_y AS BIGINT) AS cell_y,
           CASE WHEN q < 0 AND d % 172800 <> 0 THEN q - 1 ELSE q END AS time_step, CAST(sum(w) AS BIGINT) AS value
    FROM (SELECT (dropoff_zone_id - 1) % 20 AS cell_x, (dropoff_zone_id - 1) // 20 AS cell_y, d,
                 CAST(trunc(d / 172800.0) AS BIGINT) AS q, CAST(passenger_count AS BIGINT) AS w
          FROM (SELECT *, date_diff('minute', TIMESTAMP '2015-01-01 00:00:00', date_trunc('minute', dropoff_ts)) * 60 AS d
                FROM trips)
          WHERE dropoff_zone_id BETWEEN 1 AND 260 AND dropoff_ts IS NOT NULL AND passenger_count IS NOT NULL)
    GROUP BY ALL
    """,
    order="z_score DESC NULLS LAST, zone_id, time_step",
    select="CAST(cell_y * 20 + cell_x + 1 AS INTEGER) AS zone_id, time_step",
)

_TIME = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?$"
_INT = r"^ *[+-]?[0-9]+ *$"
_DEC = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def _time_ok(f: str) -> str:
    part = lambda g: f"TRY_CAST(regexp_extract({f}, '{_TIME}', {g}) AS INTEGER)"
    return (
        f"(coalesce(regexp_matches({f}, '{_TIME}'), false) AND {part(4)} <= 23 AND {part(5)} <= 59"
        f" AND coalesce({part(7)}, 0) <= 59"
        f" AND TRY_CAST(printf('%04d-%02d-%02d', {part(1)}, {part(2)}, {part(3)}) AS DATE) IS NOT NULL)"
    )


def _time_value(f: str) -> str:
    part = lambda g: f"CAST(regexp_extract({f}, '{_TIME}', {g}) AS INTEGER)"
    return f"make_timestamp({part(1)}, {part(2)}, {part(3)}, {part(4)}, {part(5)}, 0)"


_CLASSIFIED = f"""
    (SELECT *,
        CASE WHEN line IS NOT DISTINCT FROM (SELECT line FROM trip_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1) THEN 'header'
             WHEN length(line) = 0 THEN 'empty'
             WHEN len(f) < 11 THEN 'too_few_fields'
             WHEN NOT {_time_ok('f[2]')} THEN 'bad_pickup_time'
             WHEN NOT {_time_ok('f[3]')} THEN 'bad_dropoff_time'
             WHEN NOT (coalesce(regexp_matches(f[4], '{_INT}'), false) AND TRY_CAST(trim(f[4]) AS INTEGER) IS NOT NULL)
                  THEN 'bad_passenger_count'
             WHEN NOT (coalesce(regexp_matches(f[6], '{_DEC}'), false) AND coalesce(regexp_matches(f[7], '{_DEC}'), false)
                       AND coalesce(regexp_matches(f[10], '{_DEC}'), false) AND coalesce(regexp_matches(f[11], '{_DEC}'), false))
                  THEN 'bad_coordinate'
             ELSE 'valid' END AS outcome
     FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM trip_lines))
"""

# Lines and files per first failing rule.
LINE_QUALITY_REPORT_SQL = f"SELECT outcome, count(*) AS lines, count(DISTINCT file_name) AS files FROM {_CLASSIFIED} GROUP BY 1"

# Typed trips of the valid delivered lines.
QUARANTINE_TRIP_LINES_SQL = f"""
    SELECT file_name, line_no, f[1] AS vendor_id, {_time_value('f[2]')} AS pickup_ts, {_time_value('f[3]')} AS dropoff_ts,
           CAST(trim(f[4]) AS INTEGER) AS passenger_count,
           CAST(trim(f[6]) AS DOUBLE) AS pickup_lon, CAST(trim(f[7]) AS DOUBLE) AS pickup_lat,
           CAST(trim(f[10]) AS DOUBLE) AS dropoff_lon, CAST(trim(f[11]) AS DOUBLE) AS dropoff_lat
    FROM {_CLASSIFIED} WHERE outcome = 'valid'
"""

# One row per delivered file: loaded, or a copy of the file that sorts first among its equals.
LOAD_TRIP_FILES_SQL = f"""
    WITH files AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE outcome = 'valid') AS trips,
                          count(*) FILTER (WHERE outcome NOT IN ('valid', 'header', 'empty')) AS rejected,
                          list({{'n': line_no, 'line': line}} ORDER BY line_no, line) AS body
                   FROM {_CLASSIFIED} GROUP BY 1),
    named AS (SELECT *, min(file_name) OVER (PARTITION BY body) AS original FROM files)
    SELECT file_name, CASE WHEN file_name = original THEN 'loaded' ELSE 'copy' END AS status,
           CASE WHEN file_name <> original THEN original END AS copy_of, lines,
           CASE WHEN file_name = original THEN trips ELSE 0 END AS trips, CASE WHEN file_name = original THEN rejected ELSE 0 END AS rejected
    FROM named
"""
