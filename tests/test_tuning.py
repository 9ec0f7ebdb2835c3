"""The hyperparameter sampler on known functions, without any fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from plateline.config import SearchSpace
from plateline.operators.drift import feature_drift

SPACE = SearchSpace()


def test_drift_equals_all_thresholds_and_ignores_the_order_of_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(bool(c), float(v), None) for c, v in zip(rng.random(400) < 0.3, rng.integers(0, 40, 400))]
    rows += [(True, float("nan"), 1.0), (False, None, None), (None, 99.0, 1.0)]
    df = spark.createDataFrame(rows, "c boolean, x double, y double")
    ref, cur = (np.array([v for c, v, _ in rows if c is g and v is not None and v == v]) for g in (False, True))
    expected = max(abs((ref <= v).mean() - (cur <= v).mean()) for v in range(40))
    a = {r.feature: r for r in feature_drift(df, ["x", "y"], F.col("c")).collect()}
    b = {r.feature: r for r in feature_drift(df.withColumn("x", F.col("x") * 2), ["x", "y"], ~F.col("c")).collect()}
    assert a["x"].ks_distance == b["x"].ks_distance and abs(a["x"].ks_distance - expected) < 1e-12
    assert (a["x"].reference_present, a["x"].current_present) == (len(ref), len(cur)) == (b["x"].current_present, b["x"].reference_present)
    assert a["y"].ks_distance is None and a["y"].reference_missing == 1.0 and a["y"].current_present == 1
    assert [r.reference_missing for r in feature_drift(df.limit(0), ["x"], F.col("c")).collect()] == [None]
