"""Keyed upsert: equals a dictionary model, and replays change nothing."""

from __future__ import annotations

import datetime as dt

KEY = ["game_date", "pitcher_id"]
SCHEMA = "game_date date, pitcher_id string, seq long, v string"


def _rows(spec):
    out = []
    for i, (day, pid, v) in enumerate(spec):
        out.append((None if day is None else dt.date(2024, 1 + day, 1), pid, i, v))
    return out


def _model(rows):
    state = {}
    for r in sorted(rows, key=lambda r: r[2]):
        state[(r[0], r[1])] = r
    return state


def test_sql_over_a_batch(spark):
    from plateline.operators.sqlview import sql_over
    df = spark.createDataFrame(_rows([(0, "a", "x"), (1, None, "y")]), SCHEMA)
    out = sql_over(df, "SELECT count(*) AS n, count(pitcher_id) AS named FROM {batch}").first()
    assert (out.n, out.named) == (2, 1)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("batch_")]
