"""Silver-state reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from plateline.plans import delivery_reports as dr
from plateline.plans import evaluation as ev
from plateline.plans import model_jobs as mj
from plateline.plans import pitch_reports as pr
from plateline.plans import player_reports as pl
from plateline.plans import registry_reports as rr
from tests.compare import assert_same

CASES = [
    (pr.taken_pitches, pr.TAKEN_PITCHES_SQL),
    (pr.modelling_set, pr.MODELLING_SET_SQL),
    (pr.strike_rate, pr.STRIKE_RATE_SQL),
    (pr.class_counts, pr.CLASS_COUNTS_SQL),
    (pr.feature_medians, pr.FEATURE_MEDIANS_SQL),
    (pr.feature_profile, pr.FEATURE_PROFILE_SQL),
    (pr.untracked_pitch_share, pr.UNTRACKED_PITCH_SHARE_SQL),
    (pr.pitcher_called_strike_summary, pr.PITCHER_CALLED_STRIKE_SUMMARY_SQL),
    (pr.strike_rate_by_matchup, pr.STRIKE_RATE_BY_MATCHUP_SQL),
    (pr.strike_rate_by_count, pr.STRIKE_RATE_BY_COUNT_SQL),
    (pr.called_strike_zone_map, pr.CALLED_STRIKE_ZONE_MAP_SQL),
    (pr.nominal_zone_agreement, pr.NOMINAL_ZONE_AGREEMENT_SQL),
    (pr.zone_edge_strike_rate, pr.ZONE_EDGE_STRIKE_RATE_SQL),
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.log_loss, ev.LOG_LOSS_SQL),
    (ev.brier_score, ev.BRIER_SCORE_SQL),
    (ev.decision_accuracy, ev.DECISION_ACCURACY_SQL),
    (ev.calibration_curve, ev.CALIBRATION_CURVE_SQL),
    (ev.gold_summary, ev.GOLD_SUMMARY_SQL),
    (ev.accuracy_by_pitch_type, ev.ACCURACY_BY_PITCH_TYPE_SQL),
    (ev.tree_attributions, ev.TREE_ATTRIBUTIONS_SQL),
    (ev.attribution_importance, ev.ATTRIBUTION_IMPORTANCE_SQL),
    (ev.feature_drift_report, ev.FEATURE_DRIFT_REPORT_SQL),
    (ev.reg_lambda_leaf_refit, ev.REG_LAMBDA_LEAF_REFIT_SQL),
    (pl.catcher_framing, pl.CATCHER_FRAMING_SQL),
    (pl.pitch_arsenal_report, pl.PITCH_ARSENAL_REPORT_SQL),
    (pl.plate_appearance_log, pl.PLATE_APPEARANCE_LOG_SQL),
]


MORE = [
    (dr.duplicate_key_report, dr.DUPLICATE_KEY_REPORT_SQL),
    (dr.null_key_quarantine, dr.NULL_KEY_QUARANTINE_SQL),
    (dr.late_delivery_report, dr.LATE_DELIVERY_REPORT_SQL),
    (dr.changed_keys_since, dr.CHANGED_KEYS_SINCE_SQL),
    (rr.check_prod_model, rr.CHECK_PROD_MODEL_SQL),
    (rr.current_model_aliases, rr.CURRENT_MODEL_ALIASES_SQL),
    (rr.alias_history, rr.ALIAS_HISTORY_SQL),
    (rr.prod_version_asof, rr.PROD_VERSION_ASOF_SQL),
    (rr.best_trial, rr.BEST_TRIAL_SQL),
    (rr.tuning_run_summary, rr.TUNING_RUN_SUMMARY_SQL),
    (mj.class_weight, mj.CLASS_WEIGHT_SQL),
    (mj.location_grid, mj.LOCATION_GRID_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("query,sql", CASES + MORE, ids=[c[0].__name__ for c in CASES + MORE])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)



@pytest.mark.parametrize("query,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_delivery_and_registry_match_sql(spark, sf_dir, query, sql):
    assert_same(query(spark, sf_dir), sql, sf_dir)
