"""Tables that jobs write for their own later steps; all rows are made up."""

from datetime import date, datetime

from pyspark.sql import functions as F

from hotgrid.session import written_by_day


def test_a_day_is_read_without_the_others(spark):
    rows = [(1, datetime(2015, 1, 1)), (2, datetime(2015, 1, 1, 23, 59, 59)), (3, datetime(2015, 1, 2)), (4, None)]
    days = written_by_day(spark.createDataFrame(rows, "id int, at timestamp_ntz"), "at", "days")
    of = lambda day: days.where(F.col("day").eqNullSafe(F.lit(day).cast("date"))).select("id", "at")
    assert [sorted(map(tuple, of(d).collect())) for d in (date(2015, 1, 1), date(2015, 1, 2), None)] == [rows[:2], rows[2:3], rows[3:]]
    scan = of(date(2015, 1, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(day" in scan
