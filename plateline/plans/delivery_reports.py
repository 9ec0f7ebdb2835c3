"""Quality reports over raw pitch deliveries, before or beside the silver merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.session import new_workspace
from plateline.sources.tables import read_table

KEY = list(config.KEY)
NON_KEY_FIELDS = [f for f in config.SILVER_FIELDS if f not in config.KEY]

# Cut time between the two runs of the incremental examples (UTC).
DEFAULT_CUT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitch_deliveries")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once: deliveries, distinct record versions, first and last id.

    Versions are compared by a hash of the 49 non-key fields; NaN equals NaN and null
    equals null. Counting distinct hashes per key is a per-key aggregate, so only
    one small row per (key, version) crosses the shuffle.
    """
    d = _deliveries(spark, data_dir)
    # The hash skips nulls; their places tell (5, null) from (null, 5).
    version = F.xxhash64(*NON_KEY_FIELDS, *[F.col(c).isNull() for c in NON_KEY_FIELDS])
    per_version = d.groupBy(*KEY, version.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("delivery_id").alias("_first"), F.max("delivery_id").alias("_last"))
    per_key = per_version.groupBy(*KEY).agg(
        F.sum("_n").alias("deliveries"), F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_delivery_id"), F.max("_last").alias("last_delivery_id"))
    return per_key.where(F.col("deliveries") >= 2).select(
        *KEY, "deliveries", "versions", "first_delivery_id", "last_delivery_id")


DUPLICATE_KEY_REPORT_SQL = f"""
WITH v AS (SELECT {', '.join(KEY)}, delivery_id,
  md5(to_json(struct_pack({', '.join(f'{c} := {c}' for c in NON_KEY_FIELDS)}))) AS h FROM pitch_deliveries)
SELECT {', '.join(KEY)}, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT h) AS BIGINT) AS versions,
  min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id
FROM v GROUP BY ALL HAVING count(*) >= 2"""


def null_key_quarantine(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Deliveries with a null key part, written to `table` (a fresh workspace folder by default)."""
    path = table or f"{new_workspace(spark, 'null-key-quarantine')}/rows"
    null_key_rows(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with a null key part, with the names of the null parts in key order."""
    d = _deliveries(spark, data_dir)
    any_null = F.lit(False)
    for k in KEY:
        any_null = any_null | F.col(k).isNull()
    parts = F.filter(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in KEY]), lambda x: x.isNotNull())
    return d.where(any_null).select("delivery_id", *KEY, parts.alias("null_parts"), "file_path")


NULL_KEY_QUARANTINE_SQL = f"""
SELECT delivery_id, {', '.join(KEY)},
  list_filter([{', '.join(f"CASE WHEN {k} IS NULL THEN '{k}' END" for k in KEY)}], lambda x: x IS NOT NULL)
    AS null_parts, file_path
FROM pitch_deliveries WHERE {' OR '.join(f'{k} IS NULL' for k in KEY)}"""


def late_delivery_report(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Delivered files whose pitches arrived more than `max_days` whole days after their game."""
    d = _deliveries(spark, data_dir)
    g = d.groupBy("file_path").agg(
        F.min("game_date").alias("first_game_date"),
        F.max("file_modification_time").alias("file_modification_time"),
        F.count(F.lit(1)).alias("rows"))
    # Whole days from the game date's midnight UTC, whatever the session time zone.
    seconds = (F.unix_micros(F.col("file_modification_time"))
               - F.unix_date(F.col("first_game_date")).cast("long") * F.lit(86_400_000_000)) / F.lit(86_400_000_000)
    g = g.where(F.col("first_game_date").isNotNull()).withColumn("days_late", F.floor(seconds).cast("int"))
    return g.where(F.col("days_late") > max_days).select(
        "file_path", "first_game_date", "file_modification_time", "rows", "days_late")


LATE_DELIVERY_REPORT_SQL = """
WITH g AS (SELECT file_path, min(game_date) AS first_game_date, max(file_modification_time) AS file_modification_time,
  CAST(count(*) AS BIGINT) AS rows FROM pitch_deliveries GROUP BY file_path),
l AS (SELECT *, CAST(floor((epoch_us(file_modification_time) - epoch_us(CAST(first_game_date AS TIMESTAMP)))
  / 86400000000.0) AS INTEGER) AS days_late FROM g WHERE first_game_date IS NOT NULL)
SELECT * FROM l WHERE days_late > 7"""


def changed_keys_since(spark: SparkSession, data_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Keys inserted or rewritten by deliveries written at or after `cut` (an aware datetime)."""
    d = _deliveries(spark, data_dir)
    cut_ts = F.lit(cut)
    g = d.groupBy(*KEY).agg(
        F.count_if(F.col("last_update_time") >= cut_ts).alias("_after"),
        F.count_if(F.col("last_update_time") < cut_ts).alias("_before"),
        F.max("delivery_id").alias("delivery_id"))
    return g.where(F.col("_after") > 0).select(
        *KEY, F.when(F.col("_before") == 0, "insert").otherwise("update").alias("change"), "delivery_id")


CHANGED_KEYS_SINCE_SQL = f"""
SELECT {', '.join(KEY)},
  CASE WHEN count(*) FILTER (WHERE last_update_time < TIMESTAMPTZ '2025-01-01 00:00:00+00') = 0
       THEN 'insert' ELSE 'update' END AS change, max(delivery_id) AS delivery_id
FROM pitch_deliveries GROUP BY ALL
HAVING count(*) FILTER (WHERE last_update_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00') > 0"""
