"""Training, tuning, explanation and registration of the called-strike model.

Each job reads `pitch_deliveries` from a folder, takes its silver state and
taken pitches, splits them 75/25 by class with seed 42, and works on cached
Spark DataFrames; only counts, metrics and trees reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.config import BoostParams, SearchSpace
from plateline.operators import explain, metrics, registry, split, tuning
from plateline.operators import model as mdl
from plateline.operators.attributions import importance
from plateline.operators.calibration import fit_calibrator
from plateline.operators.silver import modelling_set
from plateline.operators.stats import exact_medians
from plateline.operators.store import ModelStore
from plateline.plans.pitch_reports import SILVER_CTE, silver
from plateline.session import new_workspace
from plateline.sources.tables import read_table

KEY = list(config.KEY)
FEATURES = list(config.FEATURES)
LABEL = config.LABEL
METRICS = ("test_auc", "test_logloss", "test_brier", "test_accuracy")
#: Smaller partitions of a cached split are merged up to about so many rows.
PARTITION_ROWS = 4096
#: Parameters in the order of the run table.
PARAMETERS = ("n_estimators", "max_depth", "min_child_weight", "learning_rate", "subsample", "colsample_bytree", "gamma", "reg_lambda")


def split_taken(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Taken pitches (key, features, label) with the in_test flag."""
    return split.stratified_split(modelling_set(silver(spark, data_dir)), KEY, LABEL, 0.25, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label and test flag of every taken pitch."""
    return split_taken(spark, data_dir).select(*KEY, LABEL, "in_test")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and the positive-class weight of the training split."""
    return split.class_weight_summary(modelling_set(silver(spark, data_dir)), LABEL)


CLASS_WEIGHT_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT CAST(count(*) FILTER (WHERE is_strike = 1) AS BIGINT) AS p,
             CAST(count(*) FILTER (WHERE is_strike = 0) AS BIGINT) AS q, CAST(count(*) AS BIGINT) AS n FROM taken),
t AS (SELECT *, n - CAST(ceil(n / 4.0) AS BIGINT) AS n_train FROM c WHERE n > 0),
f AS (SELECT *, (p * n_train) // n AS tp, (q * n_train) // n AS tq, (p * n_train) % n AS rp, (q * n_train) % n AS rq
      FROM t),
g AS (SELECT *, n_train - tp - tq AS extra FROM f),
h AS (SELECT n_train, n - n_train AS n_test,
        tp + CASE WHEN extra > 0 AND rp >= rq THEN 1 ELSE 0 END
           + CASE WHEN extra > 1 THEN 1 ELSE 0 END AS pos,
        tq + CASE WHEN extra > 0 AND rp < rq THEN 1 ELSE 0 END
           + CASE WHEN extra > 1 THEN 1 ELSE 0 END AS neg FROM g)
SELECT n_train AS train_rows, n_test AS test_rows, pos AS train_positives, neg AS train_negatives,
  CASE WHEN pos > 0 THEN neg / pos END AS scale_pos_weight FROM h"""


def medians_of(df: DataFrame) -> dict[str, float]:
    """Exact feature medians (19 numbers) as a dict; a feature with no values gets 0."""
    return {r["feature"]: (0.0 if r["median"] is None else float(r["median"]))
            for r in exact_medians(df, FEATURES).collect()}


def location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """60 x 60 plate grid with other features at their medians over taken pitches."""
    taken = modelling_set(silver(spark, data_dir))
    return explain.location_grid(medians_of(taken), FEATURES, spark, 60)


LOCATION_GRID_SQL = f"""WITH {SILVER_CTE},
med AS (SELECT {', '.join(f'median({f}) FILTER (WHERE NOT isnan({f})) AS {f}' for f in FEATURES)} FROM taken),
g AS (SELECT a.i, b.j FROM range(60) a(i), range(60) b(j))
SELECT CAST(g.i AS INTEGER) AS i, CAST(g.j AS INTEGER) AS j, {', '.join(
    '0.5 + 4.0 * g.j / 59.0 AS plate_loc_height' if f == 'plate_loc_height' else
    '-2.0 + 4.0 * g.i / 59.0 AS plate_loc_side' if f == 'plate_loc_side' else
    f'coalesce(med.{f}, 0.0) AS {f}' for f in FEATURES)}
FROM g, med"""


@dataclass
class Prepared:
    """Cached splits and the weighted training input of one modelling run."""

    train: DataFrame
    test: DataFrame
    training: mdl.TrainingInput
    n_rows: int

    def release(self) -> None:
        for df in (self.train, self.test, self.training.frame):
            df.unpersist()


def prepare(spark: SparkSession, data_dir: str, seed: int = 42) -> Prepared:
    return prepare_split(split_taken(spark, data_dir, seed))


def prepare_split(rows: DataFrame) -> Prepared:
    """Cache both sides of a split, in no more partitions than their rows are worth: every fit runs tasks over each of them."""
    s = rows.persist()
    sizes = {r["in_test"]: r["count"] for r in s.groupBy("in_test").count().collect()}
    train, test = (s.where(F.col("in_test") == side).coalesce(-(-sizes.get(side, 0) // PARTITION_ROWS) or 1).persist() for side in (False, True))
    ti = mdl.prepare_training(train, FEATURES, LABEL, medians_of(train))
    test.count()
    s.unpersist()
    return Prepared(train, test, ti, sum(sizes.values()))


def evaluate(model: PipelineModel, test: DataFrame, diagnose: Callable[[DataFrame], None] | None = None) -> dict:
    """Unweighted metrics of a fitted model on `test`; `diagnose` gets the same scored rows, so that they are scored once."""
    scored = mdl.predict_probability(model, test.select(*FEATURES, LABEL)).select(LABEL, "strike_probability").persist()
    try:
        row = metrics.classification_metrics(scored, LABEL, "strike_probability").first()
        if diagnose:
            diagnose(scored)
        return {k: (None if row[k] is None else float(row[k])) for k in METRICS}
    finally:
        scored.unpersist()


def diagnostics(model: PipelineModel, prep: Prepared, scored: DataFrame, scratch: str) -> dict[str, DataFrame]:
    """Calibration, attribution importance and zone surface of one fit, which keeps its trees in `scratch`."""
    shap = explain.tree_shap(model, prep.test, KEY, FEATURES, scratch, saved=f"{scratch}/booster")
    grid = explain.location_grid(prep.training.medians, FEATURES, prep.test.sparkSession, 60)
    return {"calibration": metrics.calibration_curve(scored, LABEL, "strike_probability", 10),
            "importance": importance(shap), "zone_surface": explain.zone_surface(model, grid)}


def fit_and_score(prep: Prepared, params: BoostParams, seed: int = 42, store: ModelStore | None = None,
                  run_id: int | None = None) -> tuple[PipelineModel, dict]:
    """A fitted model and its held-out metrics. With a `store`, diagnostics are kept there under `run_id`."""
    folder = new_workspace(prep.test.sparkSession, "fit")
    model = mdl.fit(prep.training, params, seed, folder)

    def diagnose(scored: DataFrame) -> None:
        store.save_diagnostics(run_id, diagnostics(model, prep, scored, folder))

    return model, evaluate(model, prep.test, diagnose if store else None)


def fit_strike_classifier(spark: SparkSession, data_dir: str, params: BoostParams | None = None) -> DataFrame:
    """Fit with fixed hyperparameters on the training split; report held-out metrics."""
    prep = prepare(spark, data_dir)
    try:
        _, m = fit_and_score(prep, params or BoostParams())
        train_rows = prep.train.count()
        test_rows = prep.test.count()
    finally:
        prep.release()
    return spark.createDataFrame(
        [(train_rows, test_rows, m["test_auc"], m["test_logloss"], m["test_brier"], m["test_accuracy"])],
        "train_rows long, test_rows long, test_auc double, test_logloss double, test_brier double, "
        "test_accuracy double")


def _run_row(run_id: int, parent_id: int | None, name: str | None, by: tuple[str, str], status: str, started: dt.datetime,
             number: int | None, params: BoostParams | None, found: dict) -> tuple:
    values = params.as_dict() if params else {}
    return (run_id, parent_id, name, *by, status, started, number, *[values.get(p) for p in PARAMETERS], *[found.get(m) for m in METRICS])


def run_search(spark: SparkSession, prep: Prepared, store: ModelStore, model_name: str, n_trials: int, seed: int,
               with_diagnostics: bool, space: SearchSpace | None = None) -> tuple[list[tuning.Trial], int]:
    """The logged search: one parent run with the best trial's parameters and AUC, one child run per trial."""
    parent_id = int(store.runs().agg(F.max("run_id")).first()[0] or 0) + 1
    by = (model_name, spark.sql("SELECT current_user() AS u").first()["u"])
    started = dt.datetime.now(dt.timezone.utc)

    def evaluate_trial(t: tuning.Trial) -> dict:
        return fit_and_score(prep, t.params, seed, store if with_diagnostics else None, parent_id + 1 + t.number)[1]

    trials = tuning.search(evaluate_trial, n_trials, seed, space)
    finished = any(t.status == "FINISHED" for t in trials)
    top = tuning.best(trials) if finished else tuning.Trial(-1, None, {}, "FAILED")
    store.log_runs([_run_row(parent_id, None, "hpo", by, "FINISHED" if finished else "FAILED", started, None, top.params,
                             {"test_auc": top.metrics.get("test_auc")})] + [
        _run_row(parent_id + 1 + t.number, parent_id, None, by, t.status, started, t.number, t.params, t.metrics or {}) for t in trials])
    return trials, parent_id


def hyperparameter_search(spark: SparkSession, data_dir: str, n_trials: int = 30, seed: int = 42) -> DataFrame:
    """Every trial of a seeded 30-trial search with its held-out AUC."""
    ws = new_workspace(spark, "search")
    store = ModelStore(spark, f"{ws}/registry")
    prep = prepare(spark, data_dir, seed)
    try:
        trials, _ = run_search(spark, prep, store, config.DEFAULT_MODEL_NAME, n_trials, seed, False)
    finally:
        prep.release()
    rows = [(t.number, t.params.n_estimators, t.params.max_depth, t.params.learning_rate, t.params.subsample,
             t.params.colsample_bytree, t.params.min_child_weight, t.params.gamma, t.params.reg_lambda,
             (t.metrics or {}).get("test_auc")) for t in trials]
    return spark.createDataFrame(rows, "trial int, n_estimators int, max_depth int, learning_rate double, "
                                       "subsample double, colsample_bytree double, min_child_weight int, "
                                       "gamma double, reg_lambda double, test_auc double")


def train_and_register(spark: SparkSession, silver_df: DataFrame, store: ModelStore,
                       alias: str = config.CHALLENGER_ALIAS, model_name: str = config.DEFAULT_MODEL_NAME,
                       n_trials: int = 30, seed: int = 42, with_diagnostics: bool = True,
                       space: SearchSpace | None = None) -> dict:
    """Search, refit the best on the training split, save a version and point `alias` at it."""
    taken = modelling_set(silver_df)
    prep = prepare_split(split.stratified_split(taken, KEY, LABEL, 0.25, seed))
    try:
        trials, parent = run_search(spark, prep, store, model_name, n_trials, seed, with_diagnostics, space)
        failed = [t for t in trials if t.status != "FINISHED"]
        if failed:
            raise RuntimeError(f"{len(failed)} fits failed, the first with: {failed[0].metrics['error']}")
        top = tuning.best(trials)
        started, refit_id = dt.datetime.now(dt.timezone.utc), parent + 1 + len(trials)
        model, m = fit_and_score(prep, top.params, seed, store if with_diagnostics else None, refit_id)
        by = (model_name, spark.sql("SELECT current_user() AS u").first()["u"])
        store.log_runs([_run_row(refit_id, None, "best", by, "FINISHED", started, None, top.params, m)])
        version = store.save_version(model_name, model, prep.test, FEATURES, m)
        store.set_alias(model_name, alias, version)
    finally:
        prep.release()
    return {"model": model_name, "model_version": version, "alias": alias,
            "best_test_auc": top.metrics["test_auc"], "test_metrics": m, "n_rows": prep.n_rows, "parent_run_id": parent}


TRAIN_SUMMARY_SCHEMA = ("model string, model_version int, alias string, best_test_auc double, test_auc double, "
                        "test_logloss double, test_brier double, test_accuracy double, n_rows long")


def summary_frame(spark: SparkSession, s: dict) -> DataFrame:
    m = s["test_metrics"]
    return spark.createDataFrame(
        [(s["model"], s["model_version"], s["alias"], s["best_test_auc"], m["test_auc"], m["test_logloss"],
          m["test_brier"], m["test_accuracy"], s["n_rows"])], TRAIN_SUMMARY_SCHEMA)


def train_strike_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full training run on a fresh workspace; returns the one-row training summary."""
    ws = new_workspace(spark, "train")
    store = ModelStore(spark, f"{ws}/registry")
    s = train_and_register(spark, silver(spark, data_dir), store)
    return summary_frame(spark, s)


def training_run_log(spark: SparkSession, data_dir: str, n_trials: int = 30, space: SearchSpace | None = None) -> DataFrame:
    """Full training run on a fresh workspace; returns its run log: the search, its trials and the refit."""
    store = ModelStore(spark, f"{new_workspace(spark, 'train-log')}/registry")
    train_and_register(spark, silver(spark, data_dir), store, n_trials=n_trials, space=space)
    return store.runs().select("run_id", "parent_run_id", "run_name", "model_name", "user_name", "status", "started_at", "trial_number",
                               *BoostParams().as_dict(), *METRICS)


def season_start(day: Column) -> Column:
    """The first day of a date's half year."""
    return F.make_date(F.year(day), F.when(F.month(day) < 7, 1).otherwise(7), F.lit(1))


def _fitted_and_tested(train: DataFrame, test: DataFrame, params: BoostParams) -> tuple[int, dict]:
    """How many rows `train` has, and the metrics on `test` of a model fitted to them; none if only one label occurs."""
    labels = train.groupBy(LABEL).count().collect()
    found = {}
    if len(labels) == 2:
        training = mdl.prepare_training(train, FEATURES, LABEL, medians_of(train))
        try:
            found = evaluate(mdl.fit(training, params), test)
        finally:
            training.frame.unpersist()
    return sum(r["count"] for r in labels), found


def season_backtest(spark: SparkSession, data_dir: str, params: BoostParams | None = None) -> DataFrame:
    """For each season but the first, a model fitted on all earlier ones and its metrics on the season.

    Weights and medians come from the earlier seasons alone. A season before which only one label
    occurred has no model and null metrics.
    """
    path = f"{new_workspace(spark, 'backtest')}/taken"
    modelling_set(silver(spark, data_dir)).where("game_date IS NOT NULL").withColumn("season", season_start(F.col("game_date"))).write.parquet(path)
    taken = spark.read.parquet(path)
    seasons = [r[0] for r in taken.select("season").distinct().orderBy("season").collect()]

    def scored_season(start: dt.date) -> tuple:
        train, test = taken.where(F.col("season") < start), taken.where(F.col("season") == start)
        train_rows, found = _fitted_and_tested(train, test, params or BoostParams())
        return (start, train_rows, test.count(), *[found.get(m) for m in METRICS])

    with ThreadPoolExecutor(4) as pool:
        rows = list(pool.map(scored_season, seasons[1:]))
    return spark.createDataFrame(rows, "season_start date, train_rows long, test_rows long, " + ", ".join(f"{m} double" for m in METRICS))


def _fixed_fit(spark: SparkSession, data_dir: str):
    prep = prepare(spark, data_dir)
    model, m = fit_and_score(prep, BoostParams())
    return prep, model, m


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree Shapley values (log-odds) of the fixed-parameter model for every test pitch."""
    ws = new_workspace(spark, "shap")
    prep, model, _ = _fixed_fit(spark, data_dir)
    out = explain.tree_shap(model, prep.test, KEY, FEATURES, f"{ws}/trees")
    # Materialise before the cached splits are released.
    path = f"{ws}/attributions"
    out.write.mode("overwrite").parquet(path)
    prep.release()
    return spark.read.parquet(path)


def trained_model_beeswarm(spark: SparkSession, data_dir: str, params: BoostParams | None = None) -> DataFrame:
    """Every test pitch's attributions beside its feature values, with the features ranked by importance."""
    ws = new_workspace(spark, "beeswarm")
    prep = prepare(spark, data_dir)
    try:
        model = mdl.fit(prep.training, params or BoostParams())
        explain.tree_shap(model, prep.test, KEY, FEATURES, f"{ws}/trees", with_values=True).write.parquet(f"{ws}/attributions")
    finally:
        prep.release()
    long = spark.read.parquet(f"{ws}/attributions")
    ranks = importance(long).select("feature", F.col("rank").alias("importance_rank"))
    return long.join(F.broadcast(ranks), "feature").select(
        *KEY, "feature", "feature_value", "attribution", "base_value", "strike_probability", "importance_rank")


def calibrated_probabilities(spark: SparkSession, data_dir: str, params: BoostParams | None = None) -> DataFrame:
    """Every test pitch's strike probability, also corrected to the strike rates observed on the test pitches.

    The class weight shifts a model's probabilities. The correction is saved with the model version,
    so that later scores can be corrected too.
    """
    ws, name = new_workspace(spark, "calibrated"), config.DEFAULT_MODEL_NAME
    store = ModelStore(spark, f"{ws}/registry")
    prep = prepare(spark, data_dir)
    try:
        model = mdl.fit(prep.training, params or BoostParams())
        mdl.predict_probability(model, prep.test).select(*KEY, LABEL, "strike_probability").write.parquet(f"{ws}/scored")
        scored = spark.read.parquet(f"{ws}/scored")
        version = store.save_version(name, model, prep.test, FEATURES, {})
        store.save_calibrator(name, version, fit_calibrator(scored, LABEL, "strike_probability"))
    finally:
        prep.release()
    return store.calibrator(name, version).transform(scored)


def strike_zone_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-parameter model's strike probability over the 60 x 60 grid at training medians."""
    ws = new_workspace(spark, "surface")
    prep, model, _ = _fixed_fit(spark, data_dir)
    grid = explain.location_grid(prep.training.medians, FEATURES, spark, 60)
    path = f"{ws}/surface"
    explain.zone_surface(model, grid).write.mode("overwrite").parquet(path)
    prep.release()
    return spark.read.parquet(path)


def save_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save as a new version with signature and 5 example rows, point challenger at it."""
    ws = new_workspace(spark, "save")
    store = ModelStore(spark, f"{ws}/registry")
    prep, model, m = _fixed_fit(spark, data_dir)
    try:
        version = store.save_version(config.DEFAULT_MODEL_NAME, model, prep.test, FEATURES, m)
        store.set_alias(config.DEFAULT_MODEL_NAME, config.CHALLENGER_ALIAS, version)
    finally:
        prep.release()
    cur = store.alias_events().select("model_name", "alias", "version")
    return store.versions().join(cur, ["model_name", "version"], "left").select(
        "model_name", "version", "alias", "model_path", "signature", "input_example", "created_by", "metrics")


def challenger_vs_prod(spark: SparkSession, data_dir: str, model_name: str = config.DEFAULT_MODEL_NAME,
                       params: BoostParams | None = None) -> DataFrame:
    """The versions that prod and challenger point at now, compared on the same held-out taken pitches.

    The registry's history says when each version was registered. Its model is fitted again to the training
    pitches of the days before, so the comparison shows what the challenger's newer pitches are worth. An
    alias that was removed has no row; a version without earlier pitches of both labels has null metrics.
    """
    events = read_table(spark, data_dir, "model_alias_events").where(F.col("model_name") == model_name)
    current = registry.current_aliases(events).where(F.col("alias").isin(config.PROD_ALIAS, config.CHALLENGER_ALIAS))
    versions = current.select("alias", "version").join(registry.registration_times(events), "version").orderBy("alias").collect()

    path = f"{new_workspace(spark, 'compare')}/taken"
    split_taken(spark, data_dir).write.parquet(path)
    taken = spark.read.parquet(path)
    test = taken.where("in_test")
    test_rows = test.count()

    def scored_version(registered_at: dt.datetime) -> tuple[int, dict]:
        known = taken.where(~F.col("in_test") & (F.col("game_date") < F.lit(registered_at).cast("date")))
        return _fitted_and_tested(known, test, params or BoostParams())

    registered = {v.version: v.registered_at for v in versions}
    with ThreadPoolExecutor(2) as pool:
        scores = dict(zip(registered, pool.map(scored_version, registered.values())))
    rows = [(model_name, v.alias, v.version, v.registered_at, scores[v.version][0], test_rows,
             *[scores[v.version][1].get(m) for m in METRICS]) for v in versions]
    return spark.createDataFrame(rows, "model_name string, alias string, version int, registered_at timestamp, train_rows long, "
                                       "test_rows long, " + ", ".join(f"{m} double" for m in METRICS))
