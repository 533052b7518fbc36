"""Order statistics, signed-rank test and bootstraps against brute-force versions."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingscope.functions.stats import two_sided_normal_pvalue
from ratingscope.operators.ordered import exact_quantiles, sorted_positions
from ratingscope.operators.pairing import change_summary


def changes_frame(spark, values, groups=None):
    if groups is None:
        return spark.createDataFrame([(float(v),) for v in values], "change double")
    return spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "manufacturer string, change double")


def brute_signed_rank(values):
    d = np.array([v for v in values if v != 0.0])
    n = len(d)
    if n == 0:
        return 0, None, None, None
    a = np.abs(d)
    order = np.argsort(a, kind="mergesort")
    ranks = np.empty(n)
    sa = a[order]
    i = 0
    tie = 0.0
    while i < n:
        j = i
        while j + 1 < n and sa[j + 1] == sa[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2.0 + 1
        t = j - i + 1
        tie += t**3 - t
        i = j + 1
    wp, wm = ranks[d > 0].sum(), ranks[d < 0].sum()
    t_stat = min(wp, wm)
    z = (t_stat - n * (n + 1) / 4) / math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - tie / 48)
    return n, wp, wm, math.erfc(abs(z) / math.sqrt(2))


def test_published_pvalue_from_statistic(spark):
    n, t, tie = 38, 134.0, 6.0
    z = (t - n * (n + 1) / 4) / math.sqrt(n * (n + 1) * (2 * n + 1) / 24 - tie / 48)
    p = spark.range(1).select(two_sided_normal_pvalue(F.lit(z)).alias("p")).first().p
    assert p == pytest.approx(0.000603952212633652, rel=1e-12)


def test_sorted_positions_and_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = list(rng.normal(0, 1, 500)) + [0.25] * 5000
    df = changes_frame(spark, values)
    pos = sorted(sorted_positions(df, "change", parts=7).collect(), key=lambda r: r.position)
    assert [r.position for r in pos] == list(range(len(values)))
    assert [r.change for r in pos] == sorted(values)
    q = exact_quantiles(df, "change", [0.025, 0.25, 0.5, 0.75], parts=5).first()
    expected = np.quantile(np.array(values), [0.025, 0.25, 0.5, 0.75])
    assert list(q) == pytest.approx(list(expected), rel=1e-12)


def test_median_change_is_order_and_partition_independent(spark):
    rng = np.random.default_rng(5)
    df = changes_frame(spark, list(rng.normal(0, 1, 1001)))
    a = change_summary(df).first()
    b = change_summary(df.repartition(13)).first()
    assert a == b
    assert a.median_change_mpg == np.median(np.array([r.change for r in df.collect()]))


def exact_median_cdf(values, draws=400_000, seed=0):
    """Monte-Carlo stand-in for the distribution of the median of n draws (brute force)."""
    x = np.sort(np.array(values))
    n = len(x)
    rng = np.random.default_rng(seed)
    meds = np.median(x[rng.integers(0, n, size=(draws // n + 1, n))], axis=1) if n > 1 else np.repeat(x, 10)
    return np.sort(meds)
