"""Evaluation and attribution reports of a fixed scorer over taken pitches.

The fixed scorer and two-split fixed tree (see functions.scoring) have
values known in closed form, so these reports check the metric, calibration
and attribution code end to end on real silver data. The same operators serve
trained models, which pass their probability column instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.functions.scoring import (FIXED_TREE_BASE_VALUE, actual_outcome, fixed_score,
                                         fixed_tree_attributions, no_nan, threshold_decision)
from plateline.operators import attributions as attr
from plateline.operators import metrics
from plateline.operators.drift import feature_drift
from plateline.operators.leaves import refit_leaves
from plateline.plans.pitch_reports import SILVER_CTE, silver, taken

KEY = list(config.KEY)
FEATURES = list(config.FEATURES)

# The fixed score p, as SQL over a row with plate_loc_side and plate_loc_height.
SCORE_SQL = """(floor(1000.0 / (1.0 + pow(greatest(
    abs(coalesce(CASE WHEN isnan(plate_loc_side) THEN NULL ELSE plate_loc_side END, 0.0)) / 0.71,
    abs(coalesce(CASE WHEN isnan(plate_loc_height) THEN NULL ELSE plate_loc_height END, 2.5) - 2.5)), 4))
    + 0.5) / 1002.0 + 1.0 / 1002.0)"""

SCORED_CTE = f"{SILVER_CTE}, scored AS (SELECT *, {SCORE_SQL} AS p FROM taken)"


def scored_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taken pitches with the fixed score p."""
    t = taken(spark, data_dir)
    return t.withColumn("p", fixed_score(F.col("plate_loc_side"), F.col("plate_loc_height")))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the fixed score, ties counted half."""
    return metrics.roc_auc(scored_taken(spark, data_dir), "is_strike", "p")


ROC_AUC_SQL = f"""WITH {SCORED_CTE},
g AS (SELECT p, sum(is_strike) AS pos, sum(1 - is_strike) AS neg FROM scored GROUP BY p),
c AS (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS nb FROM g)
SELECT CAST(coalesce(sum(pos), 0) + coalesce(sum(neg), 0) AS BIGINT) AS rows,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c"""


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the fixed score from 10,000 equal-width score bins."""
    return metrics.binned_roc_auc(scored_taken(spark, data_dir), "is_strike", "p")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log-likelihood of the label under the fixed score."""
    return scored_taken(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), metrics.log_loss_expr("is_strike", "p").alias("log_loss"))


LOG_LOSS_SQL = f"""WITH {SCORED_CTE}, q AS (SELECT is_strike, least(greatest(p, 1e-15), 1 - 1e-15) AS q FROM scored)
SELECT CAST(count(*) AS BIGINT) AS rows, -avg(is_strike * ln(q) + (1 - is_strike) * ln(1 - q)) AS log_loss FROM q"""


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the fixed score."""
    return scored_taken(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), metrics.brier_expr("is_strike", "p").alias("brier"))


BRIER_SCORE_SQL = f"""WITH {SCORED_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, avg((p - is_strike) * (p - is_strike)) AS brier FROM scored"""


def decision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of taken pitches whose thresholded fixed score matches the call."""
    return scored_taken(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"), metrics.accuracy_expr("is_strike", "p").alias("accuracy"))


DECISION_ACCURACY_SQL = f"""WITH {SCORED_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, avg(CASE WHEN (p >= 0.5)::INTEGER = is_strike THEN 1.0 ELSE 0.0 END)
  AS accuracy FROM scored"""


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin quantile reliability table of the fixed score."""
    return metrics.calibration_curve(scored_taken(spark, data_dir), "is_strike", "p", 10)


CALIBRATION_CURVE_SQL = f"""WITH {SCORED_CTE},
e AS (SELECT quantile_cont(p, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM scored),
b AS (SELECT s.*, CAST(len(list_filter(e.edges, lambda x: x < s.p)) AS INTEGER) AS bin FROM scored s, e)
SELECT bin, CAST(count(*) AS BIGINT) AS rows, avg(p) AS mean_predicted, avg(is_strike::DOUBLE) AS observed_rate
FROM b GROUP BY bin"""


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, accuracy and mean probability over gold rows with a known call, to 3 decimals."""
    s = silver(spark, data_dir)
    p = fixed_score(F.col("plate_loc_side"), F.col("plate_loc_height"))
    gold = s.select(p.alias("strike_probability"),
                    threshold_decision(p).alias("predicted_is_strike"),
                    actual_outcome(F.col("pitch_call")).alias("actual_is_strike"))
    return summarise_gold(gold)


def summarise_gold(gold: DataFrame, digits: int | None = 3) -> DataFrame:
    """taken_pitches, accuracy and avg_pred_prob over labelled gold rows; means are rounded unless `digits` is None."""
    labelled = gold.where(F.col("actual_is_strike").isNotNull())
    right = F.avg(F.when(F.col("predicted_is_strike") == F.col("actual_is_strike"), 1.0).otherwise(0.0))
    means = {"accuracy": right, "avg_pred_prob": F.avg("strike_probability")}
    return labelled.agg(F.count(F.lit(1)).alias("taken_pitches"),
                        *[(m if digits is None else F.round(m, digits)).alias(name) for name, m in means.items()])


GOLD_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT CAST(count(*) AS BIGINT) AS taken_pitches,
  round(avg(CASE WHEN (p >= 0.5)::INTEGER = is_strike THEN 1.0 ELSE 0.0 END), 3) AS accuracy,
  round(avg(p), 3) AS avg_pred_prob FROM scored"""


def accuracy_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and mean fixed score per tagged pitch type."""
    return scored_taken(spark, data_dir).groupBy("tagged_pitch_type").agg(
        F.count(F.lit(1)).alias("taken"),
        metrics.accuracy_expr("is_strike", "p").alias("accuracy"),
        F.avg("p").alias("avg_pred_prob"))


ACCURACY_BY_PITCH_TYPE_SQL = f"""WITH {SCORED_CTE}
SELECT tagged_pitch_type, CAST(count(*) AS BIGINT) AS taken,
  avg(CASE WHEN (p >= 0.5)::INTEGER = is_strike THEN 1.0 ELSE 0.0 END) AS accuracy, avg(p) AS avg_pred_prob
FROM scored GROUP BY tagged_pitch_type"""


def _fixed_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = taken(spark, data_dir)
    side, height = fixed_tree_attributions(F.col("plate_loc_side"), F.col("plate_loc_height"))
    return t.select(*KEY, *FEATURES,
                    F.lit(FIXED_TREE_BASE_VALUE).alias("base_value"),
                    side.alias("side_attribution"), height.alias("height_attribution"))


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taken pitch: base value, side and height attributions of the fixed tree, and output."""
    a = _fixed_attributions(spark, data_dir)
    return a.select(*KEY, "base_value", "side_attribution", "height_attribution",
                    (F.col("base_value") + F.col("side_attribution") + F.col("height_attribution"))
                    .alias("output"))


_ATTR_CASES = """
  CASE WHEN coalesce(CASE WHEN isnan(plate_loc_side) THEN NULL ELSE plate_loc_side END, 0.0) <= 0 THEN
    CASE WHEN coalesce(CASE WHEN isnan(plate_loc_height) THEN NULL ELSE plate_loc_height END, 2.5) <= 2.5
      THEN {a} ELSE {b} END
  ELSE CASE WHEN coalesce(CASE WHEN isnan(plate_loc_height) THEN NULL ELSE plate_loc_height END, 2.5) <= 2.5
      THEN {c} ELSE {d} END END"""

ATTRIBUTED_CTE = f"""{SILVER_CTE}, attributed AS (SELECT *, 0.5 AS base_value,
  {_ATTR_CASES.format(a=-1.25, b=-1.75, c=1.25, d=1.75)} AS side_attribution,
  {_ATTR_CASES.format(a=-0.25, b=0.25, c=-0.75, d=0.75)} AS height_attribution FROM taken)"""

TREE_ATTRIBUTIONS_SQL = f"""WITH {ATTRIBUTED_CTE}
SELECT {', '.join(KEY)}, base_value, side_attribution, height_attribution,
  base_value + side_attribution + height_attribution AS output FROM attributed"""


def _fixed_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per taken pitch and feature: value and attribution under the fixed tree."""
    a = _fixed_attributions(spark, data_dir)
    attr_cols = {f: F.lit(0.0) for f in FEATURES}
    attr_cols["plate_loc_side"] = F.col("side_attribution")
    attr_cols["plate_loc_height"] = F.col("height_attribution")
    wide = a.select(*KEY, F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("feature_value"),
                                             attr_cols[f].alias("attribution")) for f in FEATURES]).alias("_a"))
    return wide.select(*KEY, F.inline("_a"))


def attribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute fixed-tree attribution (6 decimals)."""
    return attr.importance(_fixed_long(spark, data_dir))


ATTRIBUTION_IMPORTANCE_SQL = f"""WITH {ATTRIBUTED_CTE},
m AS (SELECT unnest([{', '.join(repr(f) for f in FEATURES)}]) AS feature),
v AS (SELECT round(avg(abs(side_attribution)), 6) AS s, round(avg(abs(height_attribution)), 6) AS h,
      count(*) AS n FROM attributed),
i AS (SELECT feature, CASE WHEN feature = 'plate_loc_side' THEN coalesce(s, 0.0)
                           WHEN feature = 'plate_loc_height' THEN coalesce(h, 0.0) ELSE 0.0 END AS mean_abs_shap
      FROM m, v)
SELECT feature, mean_abs_shap, CAST(row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS INTEGER) AS rank
FROM i"""


def attribution_beeswarm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taken pitch's attribution beside its feature value, with the feature's importance rank."""
    return attr.beeswarm_table(_fixed_long(spark, data_dir), KEY)


#: Pitches before this day are the reference of the drift report, those from it on the current ones.
DRIFT_CUT = "2025-01-01"


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of taken pitches has shifted since the reference period."""
    return feature_drift(taken(spark, data_dir), FEATURES, F.col("game_date") >= F.lit(DRIFT_CUT).cast("date"))


FEATURE_DRIFT_REPORT_SQL = f"""WITH {SILVER_CTE},
d AS (SELECT *, game_date >= DATE '{DRIFT_CUT}' AS cur FROM taken WHERE game_date IS NOT NULL),
n AS (SELECT count(*) FILTER (NOT cur) AS r, count(*) FILTER (cur) AS c FROM d),
u AS (SELECT cur, unnest([{', '.join(repr(f) for f in FEATURES)}]) AS feature, unnest([{', '.join(FEATURES)}]) AS v FROM d),
v AS (SELECT feature, v, count(*) FILTER (NOT cur) AS r, count(*) FILTER (cur) AS c
      FROM u WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY feature, v),
s AS (SELECT feature, sum(r) OVER w AS r, sum(c) OVER w AS c, sum(r) OVER a AS rs, sum(c) OVER a AS cs
      FROM v WINDOW w AS (PARTITION BY feature ORDER BY v), a AS (PARTITION BY feature)),
k AS (SELECT feature, any_value(rs) AS rs, any_value(cs) AS cs,
             max(CASE WHEN rs > 0 AND cs > 0 THEN abs(r / rs - c / cs) END) AS ks FROM s GROUP BY feature),
f AS (SELECT unnest([{', '.join(repr(f) for f in FEATURES)}]) AS feature)
SELECT feature, CAST(coalesce(rs, 0) AS BIGINT) AS reference_present, CAST(coalesce(cs, 0) AS BIGINT) AS current_present,
  CASE WHEN n.r > 0 THEN (n.r - coalesce(rs, 0)) / n.r END AS reference_missing,
  CASE WHEN n.c > 0 THEN (n.c - coalesce(cs, 0)) / n.c END AS current_missing, ks AS ks_distance
FROM f LEFT JOIN k USING (feature), n"""


def _third(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, 0).when(value > high, 2).otherwise(1)


def reg_lambda_leaf_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf values of three fixed trees over side, height and side again, for a weak, usual and strong penalty."""
    rows = taken(spark, data_dir)
    side, height = F.coalesce(no_nan(F.col("plate_loc_side")), F.lit(0.0)), F.coalesce(no_nan(F.col("plate_loc_height")), F.lit(2.5))
    by_side, by_height = _third(side, -0.71, 0.71), _third(height, 1.5, 3.5)
    labels = rows.agg(F.count_if(F.col("is_strike") == 1).alias("pos"), F.count_if(F.col("is_strike") == 0).alias("neg")).first()
    strike_weight = labels["neg"] / labels["pos"] if labels["pos"] and labels["neg"] else 1.0
    trees = rows.select("is_strike", by_side.alias("tree_0"), by_height.alias("tree_1"), by_side.alias("tree_2"),
                        F.when(F.col("is_strike") == 1, strike_weight).otherwise(1.0).alias("w"))
    return refit_leaves(trees, ["tree_0", "tree_1", "tree_2"], "is_strike", "w", [0.001, 1.0, 10.0])


def _refit_steps_sql() -> str:
    """For each tree its leaf sums from the margins so far, then the margins after it."""
    steps = []
    for t in range(3):
        chance = "1 / (1 + exp(-m))"
        steps.append(f"""v{t} AS (SELECT reg_lambda, {t} AS tree, t{t} AS leaf, count(*) AS rows, sum(w * ({chance} - is_strike)) AS g,
  sum(w * {chance} * (1 - {chance})) AS h FROM m{t} GROUP BY ALL),
m{t + 1} AS (SELECT m{t}.* REPLACE (m - 0.3 * g / (h + m{t}.reg_lambda) AS m)
  FROM m{t} JOIN v{t} ON m{t}.reg_lambda = v{t}.reg_lambda AND t{t} = leaf)""")
    return ",\n".join(steps)


REG_LAMBDA_LEAF_REFIT_SQL = f"""WITH {SILVER_CTE},
x AS (SELECT is_strike, CASE WHEN isnan(plate_loc_side) OR plate_loc_side IS NULL THEN 0.0 ELSE plate_loc_side END AS s,
             CASE WHEN isnan(plate_loc_height) OR plate_loc_height IS NULL THEN 2.5 ELSE plate_loc_height END AS h,
             sum(is_strike) OVER () AS pos, sum(1 - is_strike) OVER () AS neg FROM taken),
m0 AS (SELECT is_strike, CASE WHEN is_strike = 1 AND pos > 0 AND neg > 0 THEN neg / pos ELSE 1.0::DOUBLE END AS w,
              CASE WHEN s < -0.71 THEN 0 WHEN s > 0.71 THEN 2 ELSE 1 END AS t0,
              CASE WHEN h < 1.5 THEN 0 WHEN h > 3.5 THEN 2 ELSE 1 END AS t1, t0 AS t2, reg_lambda, 0.0::DOUBLE AS m
       FROM x, (SELECT unnest([0.001, 1, 10])::DOUBLE AS reg_lambda)),
{_refit_steps_sql()}
SELECT reg_lambda, tree, leaf, CAST(rows AS BIGINT) AS rows, g AS gradient_sum, h AS hessian_sum, -g / (h + reg_lambda) AS leaf_value
FROM (SELECT * FROM v0 UNION ALL SELECT * FROM v1 UNION ALL SELECT * FROM v2)"""
