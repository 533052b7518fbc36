"""Order statistics agree with a direct calculation, however the rows are spread."""

import numpy as np
import pytest

from ratingscope.operators.ordered import exact_quantiles, sorted_positions


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_quantiles_and_positions(spark, partitions):
    random = np.random.default_rng(partitions)
    # One group holds most rows, and values repeat.
    rows = [("ab"[int(g)], float(v)) for g, v in zip(random.random(900) < 0.1, random.integers(0, 60, 900))]
    df = spark.createDataFrame([*rows, ("a", None), ("c", None)], "g string, v double").repartition(partitions)
    found = {r["g"]: list(r)[1:] for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0], ["g"]).collect()}
    places = sorted_positions(df, "v", ["g"]).collect()
    for group in "ab":
        values = sorted(v for g, v in rows if g == group)
        assert found[group] == pytest.approx(list(np.quantile(values, [0, 0.25, 0.5, 1])))
        assert sorted((r["position"], r["v"]) for r in places if r["g"] == group) == list(enumerate(values))
    assert set(found) == {"a", "b"}
