"""Correction of predicted probabilities by the outcomes observed for them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALIBRATED = "calibrated_probability"


def fit_calibrator(scored: DataFrame, label: str, score: str) -> IsotonicRegressionModel:
    """The non-decreasing function of `score` closest to the 0/1 `label` in squares (isotonic regression).

    Each score counts once, weighted by its rows, so equal scores can't get different values. Its
    `transform` adds `calibrated_probability`; scores between two known ones are interpolated.
    """
    points = scored.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("_rate"), F.count(F.lit(1)).cast("double").alias("_rows"))
    return IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_rows", predictionCol=CALIBRATED).fit(points)
