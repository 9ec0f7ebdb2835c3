"""Further text fields for an existing silver table, filled from the full records that bronze keeps."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from plateline.config import FlowConfig
from plateline.operators import upsert as up
from plateline.streaming import stages


def add_text_fields(spark: SparkSession, cfg: FlowConfig, fields: Mapping[str, str]) -> None:
    """Give silver the text columns `fields` (column name: header name of its cells) for old and new rows alike.

    Each row's fields come from the one record it was made of; its other columns keep their values.
    The whole table is written anew, once. Later runs fill the fields by themselves. A repeated call
    changes nothing. If a call is interrupted while it replaces the table, silver takes no new rows
    until the next call has completed it.
    """
    clash = set(fields) & {*stages.SILVER_COLS, "line_no", up.PARTITION_COL}
    if clash:
        raise ValueError(f"silver has other columns of these names: {', '.join(sorted(clash))}")
    known, pending = stages.read_text_fields(spark, cfg.silver)
    if pending:
        _replace(spark, cfg, known, pending)
    known = known | dict(fields)
    records = spark.read.schema(stages.BRONZE_SCHEMA).parquet(cfg.bronze).select(
        "file_path", "line_no", *[F.col("data")[cell].alias(name) for name, cell in known.items()])
    silver = spark.read.parquet(cfg.silver).drop(*known)
    staging = cfg.checkpoint(f"backfill/{uuid.uuid4().hex[:12]}")
    silver.join(records, ["file_path", "line_no"], "left").write.parquet(staging)
    _replace(spark, cfg, known, staging)
    up.delete_folder(spark, staging)


def _replace(spark: SparkSession, cfg: FlowConfig, fields: Mapping[str, str], staging: str) -> None:
    stages.write_text_fields(spark, cfg.silver, fields, staging)
    up.replace_slices(spark.read.parquet(staging), cfg.silver)
    stages.write_text_fields(spark, cfg.silver, fields, None)
