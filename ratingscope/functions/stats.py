"""Statistical scalar functions kept inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(x: Column) -> Column:
    """Complementary error function, evaluated by commons-math3, which ships with Spark."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x.cast("double")
    ).cast("double")


def two_sided_normal_pvalue(z: Column) -> Column:
    """2 * (1 - Phi(|z|)) written as erfc(|z| / sqrt 2), which keeps precision in the tail."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
