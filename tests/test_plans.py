"""Physical plans: pruned scans, pushed filters, no nested-loop joins, no Python in scoring."""

from __future__ import annotations

import re
from plateline.plans import delivery_reports, pitch_reports, registry_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_reports_read_only_needed_columns(spark, sf_dir):
    plan = _plan(pitch_reports.strike_rate(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    cols = re.search(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1).split(",")
    assert len(cols) <= 9


def test_null_key_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(delivery_reports.null_key_rows(spark, sf_dir))
    assert "PushedFilters: [Or(" in plan and "IsNull" in plan


def test_asof_lookup_is_an_equi_join(spark, sf_dir):
    plan = _plan(registry_reports.prod_version_asof(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def mdl_features():
    from plateline import config
    return config.FEATURES
