from datetime import datetime, timedelta

TRIP_SCHEMA = (
    "trip_id bigint, vendor_id string, taxi_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "passenger_count int, trip_distance double, pickup_lon double, pickup_lat double, rate_code_id int, "
    "store_and_fwd_flag string, dropoff_lon double, dropoff_lat double, payment_type int, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, pickup_zone_id int, dropoff_zone_id int, received_at timestamp_ntz"
)


def trip(trip_id, dropoff_ts, lon, lat, passengers=1, received_at=None, taxi_id=None, zone=None, total=10.0,
         pickup_ts=None, vendor="1"):
    """A made-up trip row for tests."""
    pickup_ts = pickup_ts or dropoff_ts - timedelta(minutes=10)
    return (trip_id, vendor, taxi_id, pickup_ts, dropoff_ts, passengers, 1.0, -73.95, 40.7, 1, "N", lon, lat, 1,
            total, 0.0, 0.5, 0.0, 0.0, 0.3, total, zone, zone, received_at or dropoff_ts + timedelta(minutes=5))


def cell_trip(trip_id, cx, cy, t, value, cell=0.001, step_days=2):
    """One trip at the centre of cell (cx, cy) in the middle of step t, carrying ``value`` passengers."""
    ts = datetime(2015, 1, 1) + timedelta(days=step_days * t + step_days / 2)
    return trip(trip_id, ts, (cx + 0.5) * cell, (cy + 0.5) * cell, value)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)
