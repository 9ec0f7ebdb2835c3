"""Withdrawal of faulty exports: silver and gold return to what the other files say."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.config import FlowConfig
from plateline.operators import upsert as up
from plateline.sources.tables import table_exists
from plateline.streaming import flow, stages


def withdraw_files(spark: SparkSession, cfg: FlowConfig, files: DataFrame) -> DataFrame:
    """Take the records of `files` (a column file_path) out of silver and gold; return the keys they had held.

    Bronze keeps every record, but the files are noted beside it, and no later run reads their records
    into silver or scores them. A pitch that other files also hold gets its newest remaining record
    back whole; the next scoring run fills in its gold row. Pitches that only these files held are
    gone. Withdrawing the same files again changes nothing, and completes an interrupted withdrawal.
    """
    tag = f"withdraw-{uuid.uuid4().hex[:12]}"
    noted = stages.without_withdrawn(spark, files.select("file_path").distinct(), cfg.withdrawn)
    noted.coalesce(1).write.mode("append").parquet(cfg.withdrawn)
    withdrawn = spark.read.parquet(cfg.withdrawn)

    tables = [spark.read.parquet(path) for path in (cfg.silver, cfg.gold) if table_exists(spark, path)]
    held = [t.join(withdrawn, "file_path", "left_semi").select(*config.KEY) for t in tables]
    # Written out, because the tables that the keys are read from are about to change.
    keys_path = cfg.checkpoint(f"withdraw/{tag}")
    (held[0].union(held[1]) if len(held) == 2 else held[0]).distinct().write.parquet(keys_path)
    keys = spark.read.parquet(keys_path)
    if keys.isEmpty():
        return keys

    bronze = stages.without_withdrawn(spark, spark.read.schema(stages.BRONZE_SCHEMA).parquet(cfg.bronze), cfg.withdrawn)
    typed = stages.typed_silver(bronze, stages.text_fields(spark, cfg.silver))
    lost = keys.select(*[F.col(k).alias(f"_{k}") for k in config.KEY])
    remaining = typed.join(lost, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in config.KEY], "left_semi")
    stages.upsert_silver(spark, remaining, cfg.silver, f"{cfg.silver_changes}/batch={tag}",
                         cfg.checkpoint(f"withdraw/_staging/{tag}"), removed=keys)
    if table_exists(spark, cfg.gold):
        nothing = spark.read.parquet(cfg.gold).drop(up.PARTITION_COL).limit(0)
        up.upsert(spark, nothing, cfg.gold, config.KEY, flow.gold_order_from_files(), cfg.checkpoint(f"withdraw/_gold/{tag}"),
                  removed=keys).unpersist()
    return keys
