"""Checkpointed stages on small landed files written by the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateline import config
from plateline.functions.cells import bind_cells, with_full_year
from plateline.sources.landing import cast_map_by_position

# Made-up pitch exports: two header versions, CRLF endings, quoted notes and an overflow cell.
STANDARD = ",".join(config.STANDARD_CSV_FIELDS)
REORDERED = ",".join(["Date", "PitchNo"] + [c for c in config.STANDARD_CSV_FIELDS if c not in ("Date", "PitchNo")]
                     + ["Notes"])


def _row(header: str, values: dict) -> str:
    cells = []
    for name in header.split(","):
        v = values.get(name, "")
        cells.append('"' + v.replace('"', '""') + '"' if ("," in v or '"' in v) else v)
    return ",".join(cells)


def _pitch(n: int, call: str, side: str = "0.1", height: str = "2.5", **extra) -> dict:
    v = {"PitchNo": str(n), "Date": "4/5/2024", "PitcherId": "9001", "BatterId": "9100", "Inning": "1",
         "Top/Bottom": "Top", "PAofInning": "1", "PitchofPA": str(n), "PitchCall": call,
         "PlateLocSide": side, "PlateLocHeight": height, "Tilt": "8:15", "CatcherId": "007"}
    v.update(extra)
    return v


def _write(path: str, header: str, rows: list[dict], crlf: bool = False, tail: str = "") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(header + end)
        for r in rows:
            fh.write(_row(header, r) + end)
        fh.write(tail)


def test_repeated_header_names_never_clash(spark):
    cells = ["1", "2", "3", "4"]
    for header, names in ((["A", "A", "A#2", "A"], ["A", "A#3", "A#2", "A#4"]), (["A", "A", "A", "B"], ["A", "A#2", "A#3", "B"])):
        row = spark.createDataFrame([(header, cells)], "h array<string>, c array<string>").select(bind_cells(F.col("h"), F.col("c")).alias("m")).first()
        assert row["m"] == dict(zip(names, cells))


def test_two_digit_years_are_real_days(spark):
    dates = [("3/7/24", "3/7/2024"), ("2/30/24", None), ("3/7/2024", None), ("", None), (None, None), ("x3/7/24", None)]
    rows = spark.createDataFrame(dates, "text string, expected string").withColumn("full", with_full_year(F.col("text"))).collect()
    assert all(r.full == r.expected for r in rows)


def test_records_of_several_header_versions_are_cast_by_name(spark):
    rows = [(1, {"PitchNo": "7", "Date": "2/3/2024"}), (2, {"Date": "2/4/2024", "Extra": "x", "PitchNo": ""}), (3, {"Extra": "9"}), (4, None)]
    records = spark.createDataFrame(rows, "line_no int, data map<string,string>")
    typed = cast_map_by_position(records, ["line_no"]).select("line_no", "pitch_no", F.col("game_date").cast("string")).collect()
    assert sorted(map(tuple, typed)) == [(1, 7, "2024-02-03"), (2, None, "2024-02-04"), (3, None, None), (4, None, None)]
