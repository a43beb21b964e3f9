import math

from pyspark.sql import functions as F

from hotgrid.functions.normal import two_tailed_p


def test_p_matches_erfc_over_the_whole_range(spark):
    zs = [i / 100 for i in range(-3700, 3701, 7)] + [10.0, -10.0, 3.0, 2.9999999, 0.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(two_tailed_p(F.col("z")).alias("p")).collect()]
    for z, p in zip(zs, got):
        exp = math.erfc(abs(z) / math.sqrt(2))
        assert abs(p - exp) <= 1e-15 + 1e-12 * exp, (z, p, exp)


def test_far_tail_keeps_relative_accuracy(spark):
    p = spark.range(1).select(two_tailed_p(F.lit(10.0)).alias("p")).first().p
    assert abs(p / math.erfc(10 / math.sqrt(2)) - 1) < 1e-12
    assert 1.5e-23 < p < 1.6e-23


def test_null_z_gives_null_p(spark):
    df = spark.createDataFrame([(None,)], "z double")
    assert df.select(two_tailed_p(F.col("z")).alias("p")).first().p is None
