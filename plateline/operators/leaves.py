"""Leaf values of boosted trees with an L2 penalty, refitted tree by tree as aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateline.session import checkpoint_root


def refit_leaves(rows: DataFrame, leaves: Sequence[str], label: str, weight: str, penalties: Sequence[float], rate: float = 0.3) -> DataFrame:
    """Newton leaf values of fixed trees for each penalty: -G / (H + penalty), from the sums of gradient and Hessian.

    `leaves` names a column for each tree, in order, with the leaf that a row falls into. Margins start at 0 and
    grow by `rate` times the penalised leaf values. Rows with the same leaves, label and weight have
    the same margins, so they are counted once and every tree works on their counts.
    """
    checkpoint_root(rows.sparkSession)
    groups = rows.groupBy(*leaves, label, weight).agg(F.count(F.lit(1)).alias("_n"))
    state = (groups.withColumn("reg_lambda", F.explode(F.array(*[F.lit(float(p)) for p in penalties])))
             .withColumn("_margin", F.lit(0.0)).checkpoint())
    chance = 1 / (1 + F.exp(-F.col("_margin")))
    weighed = F.col("_n") * F.col(weight)
    fitted = []
    for tree, leaf in enumerate(leaves):
        sums = state.groupBy("reg_lambda", F.col(leaf).alias("leaf")).agg(
            F.sum("_n").alias("rows"), F.sum(weighed * (chance - F.col(label))).alias("gradient_sum"),
            F.sum(weighed * chance * (1 - chance)).alias("hessian_sum"))
        values = sums.withColumn("leaf_value", -F.col("gradient_sum") / (F.col("hessian_sum") + F.col("reg_lambda"))).checkpoint()
        fitted.append(values.select("reg_lambda", F.lit(tree).alias("tree"), "leaf", "rows", "gradient_sum", "hessian_sum", "leaf_value"))
        step = values.select("reg_lambda", F.col("leaf").alias(leaf), (rate * F.col("leaf_value")).alias("_step"))
        state = state.join(step, ["reg_lambda", leaf]).withColumn("_margin", F.col("_margin") + F.col("_step")).drop("_step").checkpoint()
    return reduce(DataFrame.unionByName, fitted)
