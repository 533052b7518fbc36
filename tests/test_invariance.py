"""Results do not depend on row order or partitioning; the distributed paths stay exact."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import normalized_rows
from ratingscope.operators import benchmarks as bm
from ratingscope.operators import cleaning, quality
from ratingscope.operators.ordered import exact_quantiles, running_totals


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/fuel_ratings.parquet")


def shuffled(df, parts):
    return df.repartition(parts).orderBy(F.rand(parts)).repartition(parts)


@pytest.mark.parametrize("parts", [1, 5])
def test_quality_and_model_years_ignore_partitioning(spark, raw, parts):
    assert quality.quality_report(shuffled(raw, parts)).first() == quality.quality_report(raw).first()
    a = bm.model_year_medians(cleaning.clean_table(raw)).collect()
    b = bm.model_year_medians(cleaning.clean_table(shuffled(raw, parts))).collect()
    assert normalized_rows(a, 15) == normalized_rows(b, 15)


def test_grouped_distributed_quantiles_with_a_hot_group(spark):
    rng = np.random.default_rng(9)
    groups = ["hot"] * 3000 + list(rng.choice(["a", "b", "c"], 600))
    values = list(np.round(rng.normal(0, 2, 3600), 2))
    df = spark.createDataFrame(list(zip(groups, [float(v) for v in values])), "g string, v double")
    got = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, "v", [0.5, 0.9], ["g"], parts=6).collect()}
    for g in set(groups):
        vals = np.array([v for gg, v in zip(groups, values) if gg == g])
        assert got[g] == pytest.approx(tuple(np.quantile(vals, [0.5, 0.9])), rel=1e-12)


def test_grouped_running_totals_restart_per_group(spark):
    rows = [("x", float(i), 1) for i in range(50)] + [("y", float(i), 2) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    out = {(r.g, r.v): r._cum_w for r in running_totals(df, "v", ["w"], ["g"], parts=4).collect()}
    assert out[("x", 49.0)] == 50 and out[("y", 29.0)] == 60 and out[("y", 0.0)] == 2
