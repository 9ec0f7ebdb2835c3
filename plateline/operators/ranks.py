"""Distributed running counts over sorted values.

Exact ranks need "how many rows lie below this value". A single window over
all rows would run in one task, so values are first reduced to distinct values
with counts (map-side combined), then range-partitioned into buckets whose number
grows with the values. Bucket totals are tiny and get a prefix sum; within a bucket
a window runs per bucket, in parallel. The result is exact whatever the buckets.

Checkpoints stay until Spark's cleaner removes them, which it does only with
`spark.cleaner.referenceTracking.cleanCheckpoints`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateline.session import checkpoint_root

#: Distinct values that one task ranks.
BUCKET_VALUES = 1 << 19


def distinct_counts(df: DataFrame, value: str, weights: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Distinct (group, value) rows with summed weights, computed once and checkpointed.

    Every later step (counts, bucket edges, bucket totals, positions) reads this
    reduced table instead of recomputing the input. Null values are ignored.
    """
    checkpoint_root(df.sparkSession)
    sums = [F.sum(w).alias(w) for w in weights]
    reduced = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(*sums)
    return _materialise(reduced)


def _materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once (cached while it is written) and cut its lineage with a checkpoint."""
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def running_totals(df: DataFrame, value: str, weights: Sequence[str],
                   group: Sequence[str] = (), bucket_values: int = BUCKET_VALUES,
                   reduced: bool = False) -> DataFrame:
    """Per distinct (group, value): the summed weights, and the sums over strictly smaller values.

    Returns columns: *group, value, each weight w, and `below_<w>` for each weight.
    `df` must hold `group`, `value` and the weight columns; null values are ignored.
    With `reduced`, `df` already holds one row per distinct (group, value).
    """
    group = list(group)
    checkpoint_root(df.sparkSession)
    if reduced:
        base = df.persist()
    else:
        sums = [F.sum(w).alias(w) for w in weights]
        base = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(*sums).persist()

    buckets = max(1, math.ceil(base.count() / bucket_values))
    if buckets == 1 and reduced:
        # One task ranks them all, so there are no buckets to tell apart.
        base.unpersist()
        below = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        return df.select(*group, value, *weights, *[F.coalesce(F.sum(w).over(below), F.lit(0)).alias(f"below_{w}") for w in weights])
    bucketed = base.repartitionByRange(buckets, *group, value).withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)
    base.unpersist()

    totals = bucketed.groupBy(*group, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *group, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_bb_{w}") for w in weights])

    within = Window.partitionBy(*group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.join(F.broadcast(totals), [*group, "_bucket"])
    return out.select(
        *group, value, *weights,
        *[(F.col(f"_bb_{w}") + F.coalesce(F.sum(w).over(within), F.lit(0))).alias(f"below_{w}")
          for w in weights])


def order_statistics(df: DataFrame, value: str, positions: DataFrame,
                     group: Sequence[str] = (), count_col: str | None = None) -> DataFrame:
    """Values at 0-based ascending positions.

    `positions` holds *group, `pos` (long) and any labels; each output row adds `value`
    at that position. Values are counted with multiplicity (`count_col` when `df` is
    already one row per distinct value with its count); nulls are ignored.
    """
    group = list(group)
    if count_col is None:
        counted = running_totals(df.withColumn("_n", F.lit(1)), value, ["_n"], group)
    else:
        counted = running_totals(df.withColumnRenamed(count_col, "_n"), value, ["_n"], group, reduced=True)
    counted = counted.select(*[F.col(g).alias(f"_g_{g}") for g in group], value, "_n", "below__n")
    # Each distinct value covers positions [below_n, below_n + n).
    cond = [F.col(f"_g_{g}").eqNullSafe(F.col(g)) for g in group]
    cond += [F.col("pos") >= F.col("below__n"), F.col("pos") < F.col("below__n") + F.col("_n")]
    joined = counted.join(F.broadcast(positions), cond)
    return joined.select(*positions.columns, value)
