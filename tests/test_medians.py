"""Medians of groups large enough to be bracketed, against the sorted values."""

from __future__ import annotations

import random
import statistics

from plateline.operators.stats import BRACKET_ACCURACY, exact_medians


def test_medians_of_large_small_and_empty_groups(spark):
    draw = random.Random(3)
    sizes = {"odd": 5 * BRACKET_ACCURACY + 1, "even": 20 * BRACKET_ACCURACY, "two": 2, None: 3, "none": 0}
    groups = {g: [draw.choice((draw.gauss(0, 1), draw.randrange(-2, 3) * 1.0)) for _ in range(n)] for g, n in sizes.items()}
    groups["ties"] = [0.0] * 6000 + [7.0] * 6000
    rows = [(g, v) for g, values in groups.items() for v in [*values, None, float("nan")]]
    df = spark.createDataFrame(rows, "team string, x double").repartition(7)
    found = {r.team: (r.median, r.non_missing) for r in exact_medians(df, ["x"], ["team"]).collect()}
    assert found == {g: (statistics.median(v) if v else None, len(v)) for g, v in groups.items()}
    every = [v for values in groups.values() for v in values]
    whole = exact_medians(df, ["x"]).first()
    assert (whole.median, whole.non_missing) == (statistics.median(every), len(every))
    assert exact_medians(df.limit(0), ["x"]).collect() == [("x", None, 0)]
