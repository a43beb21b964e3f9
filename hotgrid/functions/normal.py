"""Two-tailed standard normal p-value as a native Spark expression.

Spark has no ``erf``/``erfc``. The tail probability is computed from two
classical expansions that need no coefficient tables (Abramowitz and
Stegun 26.2.11 and 26.2.14), with ``a = |z|`` and ``phi`` the normal density:

    a <  3:  p = 1 - 2 * phi(a) * a * (1 + a^2/3 * (1 + a^2/5 * (1 + ...)))   30 levels
    a >= 3:  p = 2 * phi(a) / (a + 1/(a + 2/(a + 3/(a + ...))))               40 levels

The continued fraction keeps full relative accuracy far into the tail
(z = 10 gives about 1.5e-23, not 0). Each expansion is a fold over a short
integer sequence, which keeps the generated code small even when a later
filter repeats the expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_LEVELS = 30
FRACTION_LEVELS = 40
SPLIT = 3.0


def normal_density(a: Column) -> Column:
    return F.exp(-(a * a) / 2.0) / math.sqrt(2.0 * math.pi)


def two_tailed_p(z) -> Column:
    """p = 2 * (1 - Phi(|z|)) = erfc(|z| / sqrt(2)); null for a null z."""
    z = z if isinstance(z, Column) else F.col(z)
    a = F.abs(z.cast("double"))
    phi = normal_density(a)
    series = F.aggregate(
        F.sequence(F.lit(SERIES_LEVELS), F.lit(1), F.lit(-1)),
        F.lit(1.0),
        lambda acc, k: 1.0 + a * a / (k * 2 + 1) * acc,
    )
    fraction = F.aggregate(
        F.sequence(F.lit(FRACTION_LEVELS), F.lit(1), F.lit(-1)),
        a,
        lambda acc, k: a + k / acc,
    )
    small = 1.0 - 2.0 * phi * a * series
    large = 2.0 * phi / fraction
    return F.when(z.isNull(), F.lit(None).cast("double")).when(a < SPLIT, small).otherwise(large)

