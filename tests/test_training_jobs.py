"""Training jobs on the smallest tables, with few and small trees so that they end soon."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plateline import config
from plateline.config import BoostParams, SearchSpace
from plateline.plans import model_jobs
from plateline.plans.pitch_reports import modelling_set, silver
from plateline.plans.registry_reports import current_model_aliases

FEW = SearchSpace(n_estimators=(3, 6), max_depth=(2, 3))


def test_backtest_learns_from_earlier_seasons_only(spark, small_dir):
    params = BoostParams(n_estimators=4, max_depth=2)
    rows = model_jobs.season_backtest(spark, small_dir, params).collect()
    taken = modelling_set(spark, small_dir).where("game_date IS NOT NULL").groupBy(model_jobs.season_start(F.col("game_date")).alias("s")).count()
    counts = dict(sorted((r.s, r["count"]) for r in taken.collect()))
    starts = list(counts)
    assert [r.season_start for r in rows] == starts[1:] and all((s.month, s.day) in ((1, 1), (7, 1)) for s in starts)
    for k, r in enumerate(rows, 1):
        assert (r.train_rows, r.test_rows) == (sum(counts[s] for s in starts[:k]), counts[starts[k]])
        assert r.test_auc is None or 0 <= r.test_auc <= 1


def test_beeswarm_adds_up_and_shows_the_pitchs_own_values(spark, odd_dir):
    rows = model_jobs.trained_model_beeswarm(spark, odd_dir, BoostParams(n_estimators=4, max_depth=3)).collect()
    own = {tuple(r[k] for k in config.KEY): r for r in modelling_set(spark, odd_dir).collect()}
    pitches, sizes = defaultdict(list), defaultdict(list)
    for r in rows:
        pitches[tuple(r[k] for k in config.KEY)].append(r)
        sizes[r.feature, r.importance_rank].append(abs(r.attribution))
        value = own[tuple(r[k] for k in config.KEY)][r.feature]
        assert value == r.feature_value or value != value and r.feature_value != r.feature_value
    assert {"null", "nan"} <= {"null" if r.feature_value is None else "nan" if r.feature_value != r.feature_value else "" for r in rows}
    for mine in pitches.values():
        p = mine[0].strike_probability
        assert len(mine) == 19 and abs(mine[0].base_value + sum(r.attribution for r in mine) - math.log(p / (1 - p))) < 1e-6
    order = sorted(sizes, key=lambda f: (-round(sum(sizes[f]) / len(sizes[f]), 6), f[0]))
    assert [rank for _, rank in order] == list(range(1, 20))


def test_challenger_and_prod_learn_from_pitches_before_their_registration(spark, sf_dir):
    rows = {r.alias: r for r in model_jobs.challenger_vs_prod(spark, sf_dir, params=BoostParams(n_estimators=4, max_depth=2)).collect()}
    aliases = {r.alias: r.version for r in current_model_aliases(spark, sf_dir).where(F.col("model_name") == config.DEFAULT_MODEL_NAME).collect()}
    assert {a: r.version for a, r in rows.items()} == {a: aliases[a] for a in ("challenger", "prod")}
    taken = model_jobs.stratified_split(spark, sf_dir)
    for r in rows.values():
        assert r.train_rows == taken.where(~F.col("in_test") & (F.col("game_date") < F.lit(r.registered_at).cast("date"))).count() > 0
        assert r.test_rows == taken.where("in_test").count() and r.test_auc > 0.8
    assert rows["challenger"].registered_at > rows["prod"].registered_at and rows["challenger"].train_rows >= rows["prod"].train_rows


def test_few_rows_are_kept_in_few_partitions(spark, small_dir):
    prep = model_jobs.prepare(spark, small_dir)
    assert prep.n_rows == prep.train.count() + prep.test.count()
    assert prep.train.rdd.getNumPartitions() == prep.test.rdd.getNumPartitions() == 1
    prep.release()
