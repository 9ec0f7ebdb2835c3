"""Reports on players and their plate appearances, over the current silver state of pitch deliveries.

Every function takes (spark, data_dir), reads `pitch_deliveries` and counts a re-delivered pitch once,
with its latest values. The *_SQL constants state the same results over a view named pitch_deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateline.functions.scoring import missing
from plateline.operators.silver import silver_state
from plateline.operators.stats import exact_medians
from plateline.plans.evaluation import SCORED_CTE, scored_taken
from plateline.plans.pitch_reports import SILVER_CTE, silver
from plateline.sources.tables import read_table

SWINGS = ("StrikeSwinging", "FoulBall", "InPlay")
MEASURES = ("rel_speed", "spin_rate", "induced_vert_break", "horz_break")
APPEARANCE = ["game_date", "batter_id", "inning", "inning_half", "pa_of_inning"]


def catcher_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catchers ranked by the called strikes a pitch they gain over what its location lets expect.

    Only taken pitches with a known location count. Equal gains share a rank.
    """
    located = scored_taken(spark, data_dir).where(~missing(F.col("plate_loc_side")) & ~missing(F.col("plate_loc_height")))
    catchers = located.groupBy("catcher_id").agg(
        F.count(F.lit(1)).alias("taken"), F.sum("is_strike").alias("called_strikes"), F.sum("p").alias("expected_strikes"))
    gained = catchers.withColumn("strikes_gained", F.round(F.col("called_strikes") - F.col("expected_strikes"), 6)) \
        .withColumn("gained_per_pitch", F.col("strikes_gained") / F.col("taken"))
    # One row per catcher is left, so a single task can rank them.
    return gained.withColumn("framing_rank", F.rank().over(Window.orderBy(F.col("gained_per_pitch").desc())))


CATCHER_FRAMING_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT catcher_id, count(*) AS taken, CAST(sum(is_strike) AS BIGINT) AS called_strikes, sum(p) AS expected_strikes
      FROM scored WHERE NOT isnan(plate_loc_side) AND NOT isnan(plate_loc_height) GROUP BY catcher_id),
g AS (SELECT *, round(called_strikes - expected_strikes, 6) AS strikes_gained FROM c)
SELECT *, strikes_gained / taken AS gained_per_pitch,
  CAST(rank() OVER (ORDER BY strikes_gained / taken DESC) AS INTEGER) AS framing_rank FROM g"""


def pitch_arsenal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pitcher's pitch types: how often they are thrown, their median flight, and how often swings miss."""
    key = ["pitcher_id", "tagged_pitch_type"]
    pitches = silver(spark, data_dir).select(*key, "pitch_call", *MEASURES)
    swung = F.col("pitch_call").isin(*SWINGS)
    types = pitches.groupBy(*key).agg(
        F.count(F.lit(1)).alias("pitches"), F.count_if(swung).alias("swings"),
        F.avg(F.when(swung, (F.col("pitch_call") == SWINGS[0]).cast("double"))).alias("whiff_rate"))
    types = types.withColumn("usage_share", F.col("pitches") / F.sum("pitches").over(Window.partitionBy("pitcher_id")))
    medians = exact_medians(pitches, MEASURES, key).groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(
        *[F.max(F.when(F.col("feature") == m, F.col("median"))).alias(f"median_{m}") for m in MEASURES])
    return types.join(medians, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]).select(
        *key, "pitches", "usage_share", *[f"median_{m}" for m in MEASURES], "swings", "whiff_rate")


PITCH_ARSENAL_REPORT_SQL = f"""WITH {SILVER_CTE},
t AS (SELECT pitcher_id, tagged_pitch_type, count(*) AS pitches,
  {', '.join(f'median({m}) FILTER (WHERE NOT isnan({m})) AS median_{m}' for m in MEASURES)},
  count(*) FILTER (WHERE pitch_call IN {SWINGS}) AS swings,
  count(*) FILTER (WHERE pitch_call = '{SWINGS[0]}') AS misses FROM silver GROUP BY ALL)
SELECT pitcher_id, tagged_pitch_type, pitches, pitches / sum(pitches) OVER (PARTITION BY pitcher_id) AS usage_share,
  {', '.join(f'median_{m}' for m in MEASURES)}, swings, CASE WHEN swings > 0 THEN misses / swings END AS whiff_rate FROM t"""


def plate_appearance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plate appearances with their pitches in order, how each ended, and whether any pitch is missing or repeated."""
    # A pitch's key contains its plate appearance, so one shuffle serves both the silver state and the grouping.
    pitches = silver_state(read_table(spark, data_dir, "pitch_deliveries").repartition(*APPEARANCE))
    ending = ["pitcher_id", "kor_bb", "play_result", "exit_speed", "launch_angle"]
    pitch = F.struct("pitch_of_pa", "delivery_id", "tagged_pitch_type", "pitch_call", *ending)
    grouped = pitches.groupBy(*APPEARANCE).agg(F.sort_array(F.collect_list(pitch)).alias("seen"))
    last = F.element_at("seen", -1)
    return grouped.select(
        *APPEARANCE, F.size("seen").cast("long").alias("pitches"), F.col("seen.tagged_pitch_type").alias("pitch_types"),
        F.col("seen.pitch_call").alias("pitch_calls"), *[last[c].alias(c) for c in ending],
        (F.col("seen.pitch_of_pa") == F.sequence(F.lit(1), F.size("seen"))).alias("complete"))


PLATE_APPEARANCE_LOG_SQL = f"""WITH {SILVER_CTE},
a AS (SELECT {', '.join(APPEARANCE)}, count(*) AS pitches,
  {', '.join(f'list({c} ORDER BY pitch_of_pa NULLS FIRST, delivery_id) AS {name}' for c, name in (
      ('tagged_pitch_type', 'pitch_types'), ('pitch_call', 'pitch_calls'), ('pitcher_id', 'pitchers'), ('kor_bb', 'endings'),
      ('play_result', 'results'), ('exit_speed', 'speeds'), ('launch_angle', 'angles')))},
  count(DISTINCT pitch_of_pa) = count(*) AND min(pitch_of_pa) = 1 AND max(pitch_of_pa) = count(*) AS complete
  FROM silver GROUP BY ALL)
SELECT {', '.join(APPEARANCE)}, pitches, pitch_types, pitch_calls, pitchers[-1] AS pitcher_id, endings[-1] AS kor_bb,
  results[-1] AS play_result, speeds[-1] AS exit_speed, angles[-1] AS launch_angle, coalesce(complete, false) AS complete FROM a"""
