"""Cases where a plausible shortcut would give a wrong count or a lost result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plateline.operators import metrics
from plateline.plans.delivery_reports import duplicate_key_report


def test_value_moved_to_the_next_column_is_another_version(spark, small_dir, scratch_dir):
    one = spark.read.parquet(os.path.join(small_dir, "pitch_deliveries.parquet")).limit(1)
    first = one.withColumn("delivery_id", F.lit(1).cast("long")).withColumn("hit_spin_rate", F.lit(5.0)).withColumn("distance", F.lit(None).cast("double"))
    moved = one.withColumn("delivery_id", F.lit(2).cast("long")).withColumn("hit_spin_rate", F.lit(None).cast("double")).withColumn("distance", F.lit(5.0))
    first.unionByName(moved).write.parquet(f"{scratch_dir}/pitch_deliveries.parquet")
    row = duplicate_key_report(spark, scratch_dir).first()
    assert (row.deliveries, row.versions) == (2, 2)


def test_auc_of_very_many_rows_does_not_overflow(spark):
    # Products of these counts exceed a 64-bit integer.
    counts = spark.createDataFrame([(0, 4_000_000_000, 0), (4_000_000_000, 0, 4_000_000_000)], "_pos long, _neg long, below long")
    row = metrics._area(counts, "below", "auc").first()
    assert (row.rows, row.auc) == (8_000_000_000, 1.0)
