"""Model registry kept as an append-only table of alias events.

An alias event points (model_name, alias) at a version, or removes it with a
null version. The current state, validity intervals and as-of lookups are all
plain aggregates and windows over that table, so the registry needs no
service: any Spark job can read it and appending one row moves an alias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALIAS_SCHEMA = ("event_id long, model_name string, alias string, version int, "
                "set_at timestamp, set_by string")
VERSION_SCHEMA = ("model_name string, version int, model_path string, signature string, "
                  "input_example string, created_at timestamp, created_by string, metrics string")


def current_aliases(events: DataFrame) -> DataFrame:
    """Per (model_name, alias): the latest event by set_at then event_id, if its version is set."""
    latest = events.groupBy("model_name", "alias").agg(
        F.max_by(F.struct("version", "set_at", "set_by"), F.struct("set_at", "event_id")).alias("_e"))
    return (latest.select("model_name", "alias", "_e.version", "_e.set_at", "_e.set_by")
            .where(F.col("version").isNotNull()))


def registration_times(events: DataFrame) -> DataFrame:
    """When an alias first pointed at each version of one model: version, registered_at."""
    return events.where("version IS NOT NULL").groupBy("version").agg(F.min("set_at").alias("registered_at"))


def alias_history(events: DataFrame) -> DataFrame:
    """Validity interval of every event: from its set_at until the pair's next event."""
    w = Window.partitionBy("model_name", "alias").orderBy("set_at", "event_id")
    return events.select("event_id", "model_name", "alias", "version",
                         F.col("set_at").alias("valid_from"),
                         F.lead("set_at").over(w).alias("valid_to"))


def prod_status(events: DataFrame, alias: str = "prod") -> DataFrame:
    """Per model_name: whether `alias` points at a version now, and which."""
    models = events.select("model_name").distinct()
    cur = (events.where(F.col("alias") == alias)
           .groupBy("model_name")
           .agg(F.max_by("version", F.struct("set_at", "event_id")).alias("prod_version")))
    return (models.join(cur, "model_name", "left")
            .select("model_name", F.col("prod_version").isNotNull().alias("prod_exists"),
                    F.col("prod_version").cast("int").alias("prod_version")))


def version_as_of(rows: DataFrame, time_col: str, events: DataFrame, model_name: str,
                  alias: str = "prod") -> DataFrame:
    """Stamp each row with the version `alias` pointed at when `time_col` happened.

    An as-of join without a nested loop: each validity interval is spread over
    the calendar days it touches, which turns the lookup into an equi-join on the
    day plus a range check. Spark broadcasts the day table if it is small, as it is
    for most registries, and otherwise joins by day.
    Output: the rows plus `version` (null before the first event or after removal).
    """
    ev = events.where((F.col("model_name") == model_name) & (F.col("alias") == alias))
    intervals = alias_history(ev).where(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    last_seen = rows.agg(F.max(time_col)).first()[0]
    open_end = F.lit(last_seen).cast("timestamp") if last_seen is not None else F.col("valid_from")
    end = F.coalesce(F.col("valid_to"), F.greatest(open_end, F.col("valid_from")))
    days = (intervals
            .select("version", "valid_from", "valid_to",
                    F.explode(F.sequence(F.to_date("valid_from"), F.to_date(end))).alias("_day")))
    t = F.col(time_col)
    cond = ((F.to_date(t) == F.col("_day")) & (t >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    return rows.join(days, cond, "left").drop("valid_from", "valid_to", "_day")
