"""Isotonic correction of probabilities against pooled blocks computed in plain Python."""

from __future__ import annotations

import random

from plateline.config import BoostParams
from plateline.operators.calibration import fit_calibrator
from plateline.plans import model_jobs


def _pooled(pairs: list[tuple[float, int]]) -> dict[float, float]:
    blocks: list[list] = []
    for score in sorted({s for s, _ in pairs}):
        hits = [y for s, y in pairs if s == score]
        blocks.append([[score], sum(hits), len(hits)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, hit, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + hit, blocks[-1][2] + n]
    return {s: hit / n for scores, hit, n in blocks for s in scores}


def test_corrected_probabilities_are_the_pooled_rates(spark):
    draw = random.Random(5)
    pairs = [(s, int(draw.random() < s ** 2)) for s in (draw.randrange(40) / 40 for _ in range(600))]
    expected = _pooled(pairs)
    for change in (lambda s: s, lambda s: s ** 3 - 2):
        rows = spark.createDataFrame([(change(s), y, s) for s, y in pairs], "p double, y int, own double").repartition(5)
        for r in fit_calibrator(rows, "y", "p").transform(rows).collect():
            assert abs(r.calibrated_probability - expected[r.own]) < 1e-12


def test_trained_probabilities_are_corrected_on_every_test_pitch(spark, small_dir):
    rows = model_jobs.calibrated_probabilities(spark, small_dir, BoostParams(n_estimators=4, max_depth=2)).collect()
    expected = _pooled([(r.strike_probability, r.is_strike) for r in rows])
    assert rows and all(abs(r.calibrated_probability - expected[r.strike_probability]) < 1e-9 for r in rows)
