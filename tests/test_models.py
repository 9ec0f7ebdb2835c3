"""Split, attributions and the model pipeline on small inputs built here."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plateline.config import BoostParams
from plateline.operators import model as mdl
from plateline.operators.metrics import roc_auc
from plateline.operators.ranks import running_totals


def _pitches(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        side = float(rng.uniform(-2, 2))
        height = float(rng.uniform(0.5, 4.5))
        y = int(abs(side) < 0.8 and 1.5 < height < 3.5)
        pid = None if i % 97 == 0 else f"p{i % 7}"  # odd rows: null key parts
        rows.append((pid, f"b{i}", i, side, height, y))
    return spark.createDataFrame(rows, "pitcher_id string, batter_id string, pitch int, side double, "
                                       "height double, y int")


@pytest.mark.parametrize("bucket_values", [3, 1000])
def test_running_totals_equal_plain_counts(spark, bucket_values):
    rows = [("a" if i % 3 else "b", float(i * 7 % 23), i % 4) for i in range(200)] + [("b", None, 5), ("c", float("nan"), 2), ("c", -0.5, 1)]
    found = running_totals(spark.createDataFrame(rows, "g string, v double, w long"), "v", ["w"], ["g"], bucket_values).collect()
    # NaN is the largest value
    place = {(g, repr(v)): math.inf if v != v else v for g, v, _ in rows if v is not None}
    assert {(r.g, repr(r.v)) for r in found} == set(place) and len(found) == len(place)
    for r in found:
        mine = [(place[g, repr(v)], w) for g, v, w in rows if g == r.g and v is not None]
        at = place[r.g, repr(r.v)]
        assert (r.w, r.below_w) == (sum(w for v, w in mine if v == at), sum(w for v, w in mine if v < at))


def test_auc_equals_pair_counting(spark):
    y = [0, 0, 1, 0, 1, 1, 0, 1]
    p = [.1, .2, .2, .4, .5, .7, .8, .9]
    df = spark.createDataFrame(list(zip(y, p)), "y int, p double")
    auc = roc_auc(df, "y", "p").first()["auc"]
    pairs = [(1.0 if pp > pn else 0.5 if pp == pn else 0.0)
             for yp, pp in zip(y, p) if yp == 1 for yn, pn in zip(y, p) if yn == 0]
    assert auc == pytest.approx(sum(pairs) / len(pairs))
    assert auc == pytest.approx(0.71875)


def _brute_shapley(tree_nodes, x, n_features):
    """Exact path-dependent Shapley values by enumerating every coalition."""
    by_id = {int(r["id"]): r for r in tree_nodes}

    def value(node, s):
        r = by_id[node]
        if r["leftChild"] < 0:
            return r["prediction"]
        f = r["split"]["featureIndex"]
        thr = r["split"]["leftCategoriesOrThreshold"][0]
        lc, rc = r["leftChild"], r["rightChild"]
        if f in s:
            return value(lc if x[f] <= thr else rc, s)
        cover = r["impurityStats"][0]
        return (by_id[lc]["impurityStats"][0] * value(lc, s) + by_id[rc]["impurityStats"][0] * value(rc, s)) / cover

    phi = np.zeros(n_features)
    players = list(range(n_features))
    for i in players:
        others = [j for j in players if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (value(0, set(s) | {i}) - value(0, set(s)))
    return phi


def test_reg_lambda_shrinks_leaves(spark):
    df = _pitches(spark, 500)
    ti = mdl.prepare_training(df, ["side", "height"], "y", {"side": 0.0, "height": 2.5})

    def spread(lam):
        m = mdl.fit(ti, BoostParams(n_estimators=6, max_depth=3, reg_lambda=lam), 42)
        p = mdl.predict_probability(m, df).select(F.abs(F.col("strike_probability") - 0.5).alias("d"))
        return p.agg(F.avg("d")).first()[0]

    none, light, heavy = spread(0.0), spread(1.0), spread(200.0)
    assert heavy < light <= none + 1e-12


@pytest.mark.parametrize("copies", [1, 40])
def test_training_sample_is_the_first_rows_by_their_hash(spark, copies):
    df = _pitches(spark, 4000 // copies).select("side", "height", "y").crossJoin(spark.range(copies).select()).persist()
    ti = mdl.prepare_training(df, ["side", "height"], "y", {}, rows=130)
    order = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    first = df.orderBy(order).limit(130).select("side", "height").collect()
    assert sorted(map(tuple, ti.frame.select("side", "height").collect())) == sorted(map(tuple, first))


def test_trees_are_wrapped_only_when_asked_for(spark, monkeypatch):
    df = _pitches(spark, 200)
    ti = mdl.prepare_training(df, ["side", "height"], "y", {"side": 0.0, "height": 2.5})
    wrapped, create = [], mdl.GBTClassificationModel.trees.func
    monkeypatch.setattr(mdl.GBTClassificationModel.trees, "func", lambda booster: wrapped.append(1) or create(booster))
    model = mdl.fit(ti, BoostParams(n_estimators=3, max_depth=2), 42)
    assert mdl.predict_probability(model, df).count() == 200 and mdl.booster(model).getFeaturesCol() == mdl.FEATURE_VECTOR
    assert not wrapped and len(mdl.booster(model).trees) == 3 and wrapped
