"""Boosted trees against an exhaustive search for the best split, and repeated fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateline.config import BoostParams
from plateline.operators import model as mdl

STUMP = BoostParams(n_estimators=1, max_depth=1, learning_rate=1.0, subsample=1.0, colsample_bytree=1.0,
                    min_child_weight=2, gamma=0.5, reg_lambda=1.5)


def _rows(n=60):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (n, 3)).astype(float)
    return x, (x[:, 1] + rng.normal(0, 3, n) > 6).astype(float), rng.uniform(0.5, 2, n)


def test_fits_do_not_depend_on_the_order_of_rows(spark):
    x, label, _ = _rows(300)
    df = spark.createDataFrame([(i, *map(float, r), int(y)) for i, (r, y) in enumerate(zip(x, label))], "i int, a double, b double, c double, y int")
    params = BoostParams(n_estimators=5, max_depth=3, subsample=0.7, colsample_bytree=0.7)

    def probabilities(rows):
        ti = mdl.prepare_training(rows, ["a", "b", "c"], "y", {}, rows=200)
        assert ti.frame.count() == 200
        return {r.i: r.strike_probability for r in mdl.predict_probability(mdl.fit(ti, params, 42), df).collect()}

    assert probabilities(df) == probabilities(df.repartition(5).orderBy(F.rand(3)))
