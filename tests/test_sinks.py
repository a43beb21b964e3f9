import random

import pytest
from pyspark.sql import functions as F
from hotgrid.sources.sinks import VersionedTable, double_text


def jvm_style(x: float) -> str:
    """Expected text: Python's shortest repr digits laid out as the JVM prints doubles."""
    if x != x:
        return "NaN"
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign = "-" if x < 0 else ""
    mant, exp = f"{abs(x):.17e}".split("e")
    digits = repr(abs(x))
    # shortest digits via repr, then normalise to d.ddd and exponent
    from decimal import Decimal
    d = Decimal(digits)
    t = d.as_tuple()
    ds = "".join(map(str, t.digits)).rstrip("0") or "0"
    e = len(t.digits) + t.exponent - 1
    if -3 <= e < 7:
        if e >= 0:
            whole = (ds + "0" * (e + 1))[: e + 1]
            frac = ds[e + 1:] or "0"
            return f"{sign}{whole}.{frac}"
        return f"{sign}0.{'0' * (-e - 1)}{ds}"
    return f"{sign}{ds[0]}.{ds[1:] or '0'}E{e}"


def test_double_text_is_shortest_round_trip(spark):
    rng = random.Random(3)
    values = [0.5, -1.0, 1.234e-5, 1e7, 9999999.0, 0.001, 0.0009999, 123456.789, 1.5e-23, 2.0, 0.1 + 0.2,
              -0.0, 1e300, 5e-324]
    values += [rng.uniform(-10, 10) for _ in range(300)] + [10 ** rng.uniform(-30, 30) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    for v, t in zip(values, got):
        assert t == jvm_style(v), (v, t)
        assert float(t) == v


def test_null_written_as_nan(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(double_text(F.col("x")).alias("t")).first().t == "NaN"


def test_versioned_table_keeps_latest_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(spark.range(3))
    v2 = table.write(spark.range(5), meta={"note": "second"})
    assert table.latest()["version"] == v2 and table.latest()["meta"] == {"note": "second"}
    assert table.read().count() == 5
