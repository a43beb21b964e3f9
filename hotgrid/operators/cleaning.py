"""Trip feed hygiene: repeated deliveries, the corrections feed and data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.config import DEFAULT_GRID, GridSpec, wall_clock
from hotgrid.functions.box import in_abs_box

SPAN = (datetime(2014, 11, 1), datetime(2015, 3, 1))
UPDATABLE = ("passenger_count", "dropoff_lon", "dropoff_lat", "fare_amount")


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id: its earliest delivery (by received_at).

    The minimum is taken over a struct led by received_at, so the choice is
    deterministic and the aggregate combines map-side: a trip delivered
    many times costs one row per input partition in the shuffle.
    """
    cols = [c for c in trips.columns if c != "trip_id"]
    ordered = ["received_at", *[c for c in cols if c != "received_at"]]
    first = trips.groupBy("trip_id").agg(F.min(F.struct(*ordered)).alias("_first"))
    return first.select("trip_id", *[F.col(f"_first.{c}").alias(c) for c in cols]).select(*trips.columns)


def with_sound_clock(trips: DataFrame, most_days_late: int = 30) -> DataFrame:
    """Trips received between their drop-off and ``most_days_late`` days after it; others have a wrong time."""
    end = F.col("dropoff_ts")
    return trips.where(F.col("received_at").between(end, end + F.make_dt_interval(F.lit(most_days_late))))


def normalized_changes(updates: DataFrame) -> DataFrame:
    """Distinct changes with op trimmed and case-folded, 'upsert' read as 'update', other ops dropped."""
    op = F.lower(F.trim(F.col("op")))
    op = F.when(op == "upsert", "update").otherwise(op)
    return (
        updates.dropDuplicates(["change_id"])
        .withColumn("op", op)
        .where(F.col("op").isin("update", "delete"))
    )


def change_effects(updates: DataFrame) -> DataFrame:
    """Per trip_id: whether it is deleted, the last non-null value of each field, and the update count.

    Changes apply in (changed_at, change_id) order; a field takes the value
    of the last update that sets it. A delete removes the trip for good, so
    any delete wins regardless of order.
    """
    ch = normalized_changes(updates)
    order = F.struct("changed_at", "change_id")
    is_update = F.col("op") == "update"
    aggs = [
        F.max(F.col("op") == "delete").alias("_deleted"),
        F.count_distinct(F.when(is_update, F.col("change_id"))).alias("changes_applied"),
    ]
    for c in UPDATABLE:
        aggs.append(F.max_by(F.when(is_update, F.col(c)), F.when(is_update & F.col(c).isNotNull(), order)).alias(f"_new_{c}"))
    return ch.groupBy("trip_id").agg(*aggs)


def merge_trip_updates(trips: DataFrame, updates: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Deduplicated trips with the corrections applied and deleted trips removed.

    All trips columns are kept; ``changes_applied`` counts the distinct
    update changes of each trip (0 if none). Changes to unknown trips are
    ignored.
    """
    base = trips if deduplicated else dedupe_trips(trips)
    eff = change_effects(updates)
    merged = base.join(eff, "trip_id", "left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    sets = {c: F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(trips.schema[c].dataType) for c in UPDATABLE}
    return merged.withColumns(sets).withColumn(
        "changes_applied", F.coalesce(F.col("changes_applied"), F.lit(0).cast("long"))
    ).select(*base.columns, "changes_applied")


def unknown_changes(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct changes whose trip_id matches no trip."""
    known = trips.select("trip_id").distinct()
    return normalized_changes(updates).join(known, "trip_id", "left_anti")


def _positions(spec: GridSpec) -> dict[str, Column]:
    lon, lat = F.col("dropoff_lon"), F.col("dropoff_lat")
    lo_x, hi_x, lo_y, hi_y = spec.box
    null_pos = lon.isNull() | lat.isNull()
    zero = (lon == 0) & (lat == 0)
    inside = in_abs_box(lon, lat, lo_x, hi_x, lo_y, hi_y)
    return {
        "null_dropoff_position": null_pos,
        "zero_dropoff_position": F.coalesce(zero, F.lit(False)),
        "outside_study_box": ~null_pos & ~F.coalesce(zero, F.lit(False)) & ~inside,
        "mirrored_position": inside & ((lon > 0) | (lat < 0)),
    }


def quality_checks(spec: GridSpec = DEFAULT_GRID, span: tuple[datetime, datetime] = SPAN) -> dict[str, Column]:
    """Row-level checks of the trips feed; each is true when the row fails it."""
    pos = _positions(spec)
    pc = F.col("passenger_count")
    duration = (F.col("dropoff_ts") - F.col("pickup_ts")).cast("long")
    start, end = (wall_clock(t) for t in span)
    checks = {
        "null_dropoff_position": pos["null_dropoff_position"],
        "zero_dropoff_position": pos["zero_dropoff_position"],
        "outside_study_box": pos["outside_study_box"],
        "mirrored_position": pos["mirrored_position"],
        "null_passengers": pc.isNull(),
        "zero_passengers": pc == 0,
        "over_six_passengers": pc > 6,
        "dropoff_before_pickup": F.col("dropoff_ts") < F.col("pickup_ts"),
        "over_24_hours": duration > 86400,
        "outside_span": ~((F.col("dropoff_ts") >= start) & (F.col("dropoff_ts") < end)),
        "negative_total": F.col("total_amount") < 0,
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in checks.items()}


QUALITY_CHECKS = (
    "repeated_delivery", "null_dropoff_position", "zero_dropoff_position", "outside_study_box",
    "mirrored_position", "null_passengers", "zero_passengers", "over_six_passengers",
    "dropoff_before_pickup", "over_24_hours", "outside_span", "negative_total",
)


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Rows failing each check, always one row per check; a row may fail several.

    All row checks are one aggregate pass; repeated deliveries are rows
    beyond the first per trip_id, from an exact distinct count.
    """
    checks = quality_checks()
    counts = trips.agg(
        (F.count(F.lit(1)) - F.count_distinct("trip_id")).alias("repeated_delivery"),
        *[F.count_if(c).alias(name) for name, c in checks.items()],
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in QUALITY_CHECKS)
    return counts.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, rows)")


VALIDATION_REASONS = (
    "dropoff_before_pickup", "null_dropoff_position", "null_passengers",
    "outside_span", "outside_study_box", "zero_dropoff_position",
)


def rejection_reasons(spec: GridSpec = DEFAULT_GRID) -> Column:
    """Sorted array of the validation rules a trip row fails (empty when usable).

    Mirrored positions are scored like any other, so they are no reason to reject.
    """
    checks = quality_checks(spec)
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_REASONS]))


def split_valid_trips(trips: DataFrame, spec: GridSpec = DEFAULT_GRID) -> tuple[DataFrame, DataFrame]:
    """The usable trips as they are, and the rejected ones with their ``reasons``."""
    reasons = rejection_reasons(spec)
    return trips.where(F.size(reasons) == 0), trips.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def late_arrivals(trips: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows over 1 hour and over 2 days late, stored records, largest delay."""
    delay = (F.col("received_at") - F.col("dropoff_ts")).cast("long")
    return trips.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 3600).alias("late"),
        F.count_if(delay > 172800).alias("very_late"),
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("stored"),
        F.max(delay).alias("max_delay"),
    )
