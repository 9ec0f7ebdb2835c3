"""Keyed pitch state: latest delivery per natural key, taken pitches, model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateline import config
from plateline.functions.scoring import strike_label


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key (nulls in key parts equal each other): the first by `order`.

    Runs as one shuffle on the key; Spark's window group limit trims each map
    partition to its best row before the exchange, so repeated keys cost little.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def silver_state(deliveries: DataFrame, key: Sequence[str] = config.KEY,
                 order_col: str = "delivery_id") -> DataFrame:
    """Current silver state of typed deliveries: per key, the row with the greatest `order_col`."""
    return latest_per_key(deliveries, key, [F.col(order_col).desc()])


def taken_pitches(silver: DataFrame, call_col: str = "pitch_call",
                  calls: Sequence[str] = config.TAKEN_CALLS) -> DataFrame:
    """Pitches the umpire called (exact text); null and other calls are left out."""
    return silver.where(F.col(call_col).isin(*calls))


def with_label(df: DataFrame, call_col: str = "pitch_call", label: str = config.LABEL) -> DataFrame:
    return df.withColumn(label, strike_label(F.col(call_col)))


def modelling_set(silver: DataFrame, key: Sequence[str] = config.KEY,
                  features: Sequence[str] = config.FEATURES,
                  label: str = config.LABEL) -> DataFrame:
    """Key, ordered features (nulls and NaN kept) and the 0/1 label of every taken pitch."""
    taken = with_label(taken_pitches(silver), label=label)
    return taken.select(*key, *features, label)
