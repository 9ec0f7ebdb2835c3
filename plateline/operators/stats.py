"""Per-feature profiles and medians over wide pitch tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateline.functions.scoring import no_nan

#: Inverse of the sketch's rank error when medians are bracketed; 0.6 % of a large group's values are then ranked.
BRACKET_ACCURACY = 1000


def long_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and feature: *keep, feature, value (NaN kept)."""
    return df.unpivot(list(keep), list(features), "feature", "value")


def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """rows, nulls, NaNs, present, and min/max/mean of present values per feature."""
    long = long_features(df.select(*features), features)
    v = F.col("value")
    present = no_nan(v)
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(F.isnan(v)).alias("nans"),
        F.count(present).alias("present"),
        F.min(present).alias("min"),
        F.max(present).alias("max"),
        F.avg(present).alias("mean"))


def exact_medians(df: DataFrame, features: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Exact median per feature, in each `group` if given, over values that are neither null nor NaN.

    The middle value, or the mean of the two middle values for an even count; null
    when there are none. Columns: *group, feature, median, non_missing; null is a group of its own.
    A mergeable sketch first brackets the middle of each large group. Values outside the
    bracket are only counted, so ranks are taken among a small share of a large group's values.
    """
    by = [*group, "feature"]
    long = long_features(df.select(*group, *features), features, group).select(*by, no_nan(F.col("value")).alias("value"))
    inside = [0.5 - 3 / BRACKET_ACCURACY, 0.5 + 3 / BRACKET_ACCURACY]
    brackets = long.groupBy(*by).agg(F.count("value").alias("non_missing"),
                                     F.percentile_approx("value", inside, BRACKET_ACCURACY).alias("_bracket"))
    # The sketch may be off by count / accuracy ranks; small groups are ranked whole.
    sketched = F.when(F.col("non_missing") > 4 * BRACKET_ACCURACY, F.col("_bracket"))
    limits = brackets.select(*[F.col(c).alias(f"_{c}") for c in by], "non_missing", sketched[0].alias("_from"), sketched[1].alias("_to"))
    if not group:
        limits = F.broadcast(limits)  # one row per feature
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    value = F.col("value")
    near = long.where(value.isNotNull()).join(limits, match).where(F.col("_to").isNull() | (value <= F.col("_to")))
    counted = near.groupBy(*by, "non_missing", F.when(F.col("_from").isNull() | (value >= F.col("_from")), value).alias("value")).agg(
        F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*by).orderBy(F.col("value").asc_nulls_first()))

    def at(position: Column) -> Column:
        position = position.cast("long")
        return F.max(F.when((position < F.col("_upto")) & (position >= F.col("_upto") - F.col("_n")), value))

    count = F.col("non_missing")
    middle = (counted.withColumn("_upto", upto).groupBy(*by, "non_missing")
              .agg(((at((count - 1) / 2) + at(count / 2)) / 2.0).alias("median")))
    every = brackets.select(*by) if group else df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    every = every.select(*[F.col(c).alias(f"_{c}") for c in by])
    return every.join(middle, match, "left").select(
        *[F.col(f"_{c}").alias(c) for c in by], "median", F.coalesce("non_missing", F.lit(0)).cast("long").alias("non_missing"))


def approx_medians(df: DataFrame, features: Sequence[str], relative_error: float = 0.001) -> DataFrame:
    """Approximate median per feature from a mergeable quantile sketch.

    `percentile_approx` with accuracy 1/relative_error returns a stored value whose
    rank is within relative_error * n of the true middle rank. Columns: feature,
    median_approx, non_missing (exact).
    """
    long = long_features(df.select(*features), features).select(
        "feature", no_nan(F.col("value")).alias("value"))
    accuracy = int(round(1.0 / relative_error))
    agg = long.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median_approx"),
        F.count("value").alias("non_missing"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(agg, "feature", "left").fillna(0, ["non_missing"])
            .select("feature", "median_approx", "non_missing"))


def median_row(medians: DataFrame, features: Sequence[str], default: float = 0.0) -> DataFrame:
    """Pivot (feature, median) into one row with a column per feature; null medians -> default."""
    row = medians.groupBy().pivot("feature", list(features)).agg(F.first("median"))
    return row.select(*[F.coalesce(F.col(f).cast("double"), F.lit(default)).alias(f) for f in features])
