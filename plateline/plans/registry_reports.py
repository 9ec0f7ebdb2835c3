"""Reports over the model registry's alias events and the logged tuning runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.operators import registry
from plateline.operators.ranks import order_statistics
from plateline.sources.tables import read_table

PARAMS = ["n_estimators", "max_depth", "learning_rate", "subsample", "colsample_bytree",
          "min_child_weight", "gamma", "reg_lambda"]


def check_prod_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model: does a prod alias exist now, and at which version."""
    return registry.prod_status(read_table(spark, data_dir, "model_alias_events"), config.PROD_ALIAS)


CHECK_PROD_MODEL_SQL = """
WITH r AS (SELECT model_name, version, row_number() OVER (PARTITION BY model_name ORDER BY set_at DESC, event_id DESC)
           AS rn FROM model_alias_events WHERE alias = 'prod'),
cur AS (SELECT model_name, version AS v FROM r WHERE rn = 1),
m AS (SELECT DISTINCT model_name FROM model_alias_events)
SELECT m.model_name, cur.v IS NOT NULL AS prod_exists, CAST(cur.v AS INTEGER) AS prod_version
FROM m LEFT JOIN cur USING (model_name)"""


def current_model_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (model, alias) pair's current version, with who set it and when."""
    return registry.current_aliases(read_table(spark, data_dir, "model_alias_events"))


CURRENT_MODEL_ALIASES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY set_at DESC, event_id DESC) AS rn
           FROM model_alias_events)
SELECT model_name, alias, version, set_at, set_by FROM r WHERE rn = 1 AND version IS NOT NULL"""


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every alias event."""
    return registry.alias_history(read_table(spark, data_dir, "model_alias_events"))


ALIAS_HISTORY_SQL = """
SELECT event_id, model_name, alias, version, set_at AS valid_from,
  lead(set_at) OVER (PARTITION BY model_name, alias ORDER BY set_at, event_id) AS valid_to
FROM model_alias_events"""


def prod_version_asof(spark: SparkSession, data_dir: str,
                      model_name: str = config.DEFAULT_MODEL_NAME) -> DataFrame:
    """Each delivery stamped with the prod version of `model_name` at its write time."""
    d = read_table(spark, data_dir, "pitch_deliveries").select("delivery_id", "last_update_time")
    events = read_table(spark, data_dir, "model_alias_events")
    out = registry.version_as_of(d, "last_update_time", events, model_name, config.PROD_ALIAS)
    return out.select("delivery_id", "last_update_time", F.col("version").alias("prod_version"))


PROD_VERSION_ASOF_SQL = """
WITH e AS (SELECT * FROM model_alias_events WHERE model_name = 'strike_predictor' AND alias = 'prod')
SELECT d.delivery_id, d.last_update_time,
  (SELECT e.version FROM e WHERE e.set_at <= d.last_update_time ORDER BY e.set_at DESC, e.event_id DESC LIMIT 1)
    AS prod_version
FROM pitch_deliveries d"""


def _trials(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("parent_run_id").isNotNull())


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: the finished trial with the greatest test AUC (ties: lower trial, lower run id)."""
    runs = read_table(spark, data_dir, "tuning_runs")
    done = _trials(runs).where((F.col("status") == "FINISHED") & F.col("test_auc").isNotNull())
    order = F.struct(F.col("test_auc"), -F.col("trial_number"), -F.col("run_id"))
    best = done.groupBy("parent_run_id").agg(
        F.max_by(F.struct("run_id", "trial_number", *PARAMS, "test_auc"), order).alias("_b"))
    return best.select("parent_run_id", "_b.*")


BEST_TRIAL_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY parent_run_id ORDER BY test_auc DESC, trial_number, run_id) AS rn
           FROM tuning_runs WHERE parent_run_id IS NOT NULL AND status = 'FINISHED' AND test_auc IS NOT NULL)
SELECT parent_run_id, run_id, trial_number, {', '.join(PARAMS)}, test_auc FROM t WHERE rn = 1"""


def tuning_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search: owner, start, trial counts by status, best and median test AUC, last trial start."""
    runs = read_table(spark, data_dir, "tuning_runs")
    parents = runs.where(F.col("parent_run_id").isNull()).select(
        "run_id", "model_name", "user_name", "started_at")
    trials = _trials(runs)
    agg = trials.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("status") == "FINISHED").alias("finished"),
        F.count_if(F.col("status") != "FINISHED").alias("not_finished"),
        F.max("test_auc").alias("best_test_auc"),
        F.max("started_at").alias("last_trial_at"))
    med = _median_auc(trials)
    out = (parents.join(agg, parents["run_id"] == agg["parent_run_id"], "left")
           .join(med, parents["run_id"] == med["_pid"], "left"))
    return out.select(
        "run_id", "model_name", "user_name", "started_at",
        F.coalesce("trials", F.lit(0)).cast("long").alias("trials"),
        F.coalesce("finished", F.lit(0)).cast("long").alias("finished"),
        F.coalesce("not_finished", F.lit(0)).cast("long").alias("not_finished"),
        "best_test_auc", F.col("median").alias("median_test_auc"), "last_trial_at")


def _median_auc(trials: DataFrame) -> DataFrame:
    """Exact median test AUC per search, through the distributed order statistics."""
    t = trials.where(F.col("test_auc").isNotNull() & ~F.isnan("test_auc")).select(
        F.col("parent_run_id").alias("_pid"), "test_auc")
    n = t.groupBy("_pid").agg(F.count(F.lit(1)).alias("_m"))
    pos = (n.select("_pid", ((F.col("_m") - 1) / 2).cast("long").alias("pos"))
           .unionByName(n.select("_pid", (F.col("_m") / 2).cast("long").alias("pos"))).distinct())
    vals = order_statistics(t, "test_auc", pos, ["_pid"])
    lo_hi = n.select("_pid", ((F.col("_m") - 1) / 2).cast("long").alias("_lo"),
                     (F.col("_m") / 2).cast("long").alias("_hi"))
    v = vals.join(lo_hi, "_pid").groupBy("_pid").agg(
        F.max(F.when(F.col("pos") == F.col("_lo"), F.col("test_auc"))).alias("_vlo"),
        F.max(F.when(F.col("pos") == F.col("_hi"), F.col("test_auc"))).alias("_vhi"))
    return v.select("_pid", ((F.col("_vlo") + F.col("_vhi")) / 2.0).alias("median"))


TUNING_RUN_SUMMARY_SQL = """
WITH p AS (SELECT run_id, model_name, user_name, started_at FROM tuning_runs WHERE parent_run_id IS NULL),
t AS (SELECT parent_run_id, CAST(count(*) AS BIGINT) AS trials,
        CAST(count(*) FILTER (WHERE status = 'FINISHED') AS BIGINT) AS finished,
        CAST(count(*) FILTER (WHERE status <> 'FINISHED') AS BIGINT) AS not_finished,
        max(test_auc) AS best_test_auc, median(test_auc) AS median_test_auc, max(started_at) AS last_trial_at
      FROM tuning_runs WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id)
SELECT p.run_id, p.model_name, p.user_name, p.started_at, coalesce(t.trials, 0) AS trials,
  coalesce(t.finished, 0) AS finished, coalesce(t.not_finished, 0) AS not_finished,
  t.best_test_auc, t.median_test_auc, t.last_trial_at
FROM p LEFT JOIN t ON p.run_id = t.parent_run_id"""
