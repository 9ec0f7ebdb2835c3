"""How far a feature's values have shifted between two groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateline.functions.scoring import no_nan
from plateline.operators.ranks import distinct_counts, running_totals
from plateline.operators.stats import long_features


def feature_drift(df: DataFrame, features: Sequence[str], is_current: Column) -> DataFrame:
    """Per feature the present values and the missing share of both groups, and the distance between their values.

    `is_current` puts a row into the current group (true) or the reference (false); rows where it is
    null are left out. `ks_distance` is the exact two-sample Kolmogorov-Smirnov statistic of the values
    that are neither null nor NaN. It is null if a group has none, as is the missing share of an empty group.
    """
    rows = df.select(is_current.alias("_current"), *features).where("_current IS NOT NULL")
    long = long_features(rows, features, ["_current"]).select(
        "feature", no_nan(F.col("value")).alias("value"), F.col("_current").cast("long").alias("_cur"), (~F.col("_current")).cast("long").alias("_ref"))
    rows_of = rows.agg(F.count_if(~F.col("_current")).alias("_all_ref"), F.count_if("_current").alias("_all_cur"))
    counts = distinct_counts(long, "value", ["_ref", "_cur"], ["feature"])
    present = counts.groupBy("feature").agg(F.sum("_ref").alias("reference_present"), F.sum("_cur").alias("current_present"))
    passed = running_totals(counts, "value", ["_ref", "_cur"], ["feature"], reduced=True).join(F.broadcast(present), "feature")
    gap = F.abs((F.col("below__ref") + F.col("_ref")) / F.col("reference_present") - (F.col("below__cur") + F.col("_cur")) / F.col("current_present"))
    distance = passed.where("reference_present > 0 AND current_present > 0").groupBy("feature").agg(F.max(gap).alias("ks_distance"))

    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = (names.join(present, "feature", "left").join(distance, "feature", "left").crossJoin(F.broadcast(rows_of))
           .fillna(0, ["reference_present", "current_present"]))

    def missing_share(present_rows: str, all_rows: str) -> Column:
        return F.when(F.col(all_rows) > 0, (F.col(all_rows) - F.col(present_rows)) / F.col(all_rows))

    return out.select("feature", "reference_present", "current_present", missing_share("reference_present", "_all_ref").alias("reference_missing"),
                      missing_share("current_present", "_all_cur").alias("current_missing"), "ks_distance")
