"""Reports over the current silver state of typed pitch deliveries.

Every function takes (spark, data_dir), reads `pitch_deliveries` from that
folder, reduces it to one row per natural key (the latest delivery wins) and
returns a lazy DataFrame. The *_SQL constants state the same results in plain
SQL over a view named pitch_deliveries; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline import config
from plateline.functions.scoring import in_nominal_zone, missing
from plateline.operators import silver as ops
from plateline.operators import stats
from plateline.sources.tables import read_table

KEY = list(config.KEY)
FEATURES = list(config.FEATURES)

# Current silver state and taken pitches, as SQL common table expressions.
SILVER_CTE = """
silver AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game_date, pitcher_id, batter_id, inning, inning_half, pa_of_inning, pitch_of_pa
      ORDER BY delivery_id DESC) AS _rn
    FROM pitch_deliveries) WHERE _rn = 1),
taken AS (
  SELECT *, CAST(pitch_call = 'StrikeCalled' AS INTEGER) AS is_strike
  FROM silver WHERE pitch_call IN ('StrikeCalled', 'BallCalled', 'BallinDirt'))
"""


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver state of the deliveries in `data_dir`."""
    return ops.silver_state(read_table(spark, data_dir, "pitch_deliveries"))


def taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taken silver pitches with their 0/1 label."""
    return ops.with_label(ops.taken_pitches(silver(spark, data_dir)))


def taken_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and call of every taken silver pitch."""
    return ops.taken_pitches(silver(spark, data_dir)).select(*KEY, "pitch_call")


TAKEN_PITCHES_SQL = f"WITH {SILVER_CTE} SELECT {', '.join(KEY)}, pitch_call FROM taken"


def modelling_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, the 19 ordered features and is_strike for every taken pitch."""
    return ops.modelling_set(silver(spark, data_dir))


MODELLING_SET_SQL = f"WITH {SILVER_CTE} SELECT {', '.join(KEY + FEATURES)}, is_strike FROM taken"


def strike_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taken pitches and the called-strike share, rounded to 3 decimals."""
    return taken(spark, data_dir).agg(
        F.count(F.lit(1)).alias("rows"),
        F.round(F.avg(F.col("is_strike").cast("double")), 3).alias("strike_rate"))


STRIKE_RATE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(count(*) AS BIGINT) AS rows, round(avg(is_strike::DOUBLE), 3) AS strike_rate FROM taken"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taken pitches per label."""
    return taken(spark, data_dir).groupBy("is_strike").agg(F.count(F.lit(1)).alias("rows"))


CLASS_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT is_strike, CAST(count(*) AS BIGINT) AS rows FROM taken GROUP BY is_strike"""


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and non-missing count of each feature over taken pitches."""
    return stats.exact_medians(taken(spark, data_dir), FEATURES)


FEATURE_MEDIANS_SQL = f"""WITH {SILVER_CTE},
long AS (UNPIVOT (SELECT {', '.join(FEATURES)} FROM taken) ON {', '.join(FEATURES)}
         INTO NAME feature VALUE value),
ok AS (SELECT feature, value FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
names AS (SELECT unnest([{', '.join(repr(f) for f in FEATURES)}]) AS feature)
SELECT n.feature, median(ok.value)::DOUBLE AS median, CAST(count(ok.value) AS BIGINT) AS non_missing
FROM names n LEFT JOIN ok ON n.feature = ok.feature GROUP BY n.feature"""


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median of each feature over taken pitches (rank error <= 0.1% of n)."""
    return stats.approx_medians(taken(spark, data_dir), FEATURES, relative_error=0.001)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, NaN and present counts and min/max/mean per feature over all silver rows."""
    return stats.feature_profile(silver(spark, data_dir), FEATURES).select(
        "feature", "rows", "nulls", "nans", "present", "min", "max", "mean")


FEATURE_PROFILE_SQL = f"""WITH {SILVER_CTE},
long AS ({' UNION ALL '.join(f"SELECT '{f}' AS feature, {f} AS value FROM silver" for f in FEATURES)})
SELECT feature, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
  CAST(count(*) FILTER (WHERE isnan(value)) AS BIGINT) AS nans,
  CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS present,
  min(value) FILTER (WHERE NOT isnan(value)) AS min,
  max(value) FILTER (WHERE NOT isnan(value)) AS max,
  avg(value) FILTER (WHERE NOT isnan(value)) AS mean
FROM long GROUP BY feature"""


def untracked_pitch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: silver pitches, those lacking all 19 features, and their share."""
    s = silver(spark, data_dir)
    untracked = F.lit(True)
    for f in FEATURES:
        untracked = untracked & missing(F.col(f))
    return (s.groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("pitches"), F.count_if(untracked).alias("untracked"))
            .withColumn("untracked_share", F.col("untracked") / F.col("pitches")))


UNTRACKED_PITCH_SHARE_SQL = f"""WITH {SILVER_CTE}
SELECT file_path, CAST(count(*) AS BIGINT) AS pitches,
  CAST(count(*) FILTER (WHERE {' AND '.join(f'({f} IS NULL OR isnan({f}))' for f in FEATURES)}) AS BIGINT)
    AS untracked,
  count(*) FILTER (WHERE {' AND '.join(f'({f} IS NULL OR isnan({f}))' for f in FEATURES)}) / count(*)
    AS untracked_share
FROM silver GROUP BY file_path"""


def _rate_by(spark: SparkSession, data_dir: str, cols: list[str], count_name: str = "taken") -> DataFrame:
    # count and sum are algebraic: partial aggregation before the shuffle keeps a
    # pitcher with a tenth of all pitches to one pre-summed row per map task.
    return taken(spark, data_dir).groupBy(*cols).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(F.col("is_strike").cast("double")).alias("strike_rate"))


def pitcher_called_strike_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pitcher: taken pitches, called strikes and their rate."""
    return taken(spark, data_dir).groupBy("pitcher_id").agg(
        F.count(F.lit(1)).alias("taken"),
        F.sum("is_strike").cast("long").alias("called_strikes")).withColumn(
        "strike_rate", F.col("called_strikes") / F.col("taken"))


PITCHER_CALLED_STRIKE_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT pitcher_id, CAST(count(*) AS BIGINT) AS taken, CAST(sum(is_strike) AS BIGINT) AS called_strikes,
  sum(is_strike) / count(*) AS strike_rate FROM taken GROUP BY pitcher_id"""


def strike_rate_by_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called-strike rate per pitcher hand and batter side."""
    return _rate_by(spark, data_dir, ["pitcher_throws", "batter_side"])


STRIKE_RATE_BY_MATCHUP_SQL = f"""WITH {SILVER_CTE}
SELECT pitcher_throws, batter_side, CAST(count(*) AS BIGINT) AS taken, avg(is_strike::DOUBLE) AS strike_rate
FROM taken GROUP BY pitcher_throws, batter_side"""


def strike_rate_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Called-strike rate per ball-strike count."""
    return _rate_by(spark, data_dir, ["balls", "strikes"])


STRIKE_RATE_BY_COUNT_SQL = f"""WITH {SILVER_CTE}
SELECT balls, strikes, CAST(count(*) AS BIGINT) AS taken, avg(is_strike::DOUBLE) AS strike_rate
FROM taken GROUP BY balls, strikes"""


def called_strike_zone_map(spark: SparkSession, data_dir: str, cell: float = 0.25) -> DataFrame:
    """Observed called-strike rate in square plate cells of `cell` feet."""
    t = taken(spark, data_dir).where(
        ~missing(F.col("plate_loc_side")) & ~missing(F.col("plate_loc_height")))
    t = t.select(F.floor(F.col("plate_loc_side") / cell).cast("int").alias("side_cell"),
                 F.floor(F.col("plate_loc_height") / cell).cast("int").alias("height_cell"),
                 "is_strike")
    return (t.groupBy("side_cell", "height_cell")
            .agg(F.count(F.lit(1)).alias("taken"), F.sum("is_strike").cast("long").alias("strikes"))
            .select("side_cell", "height_cell", "taken", "strikes",
                    (F.col("strikes") / F.col("taken")).alias("strike_rate"),
                    (F.col("side_cell") * cell).alias("side_lo"),
                    (F.col("height_cell") * cell).alias("height_lo")))


CALLED_STRIKE_ZONE_MAP_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT CAST(floor(plate_loc_side / 0.25) AS INTEGER) AS side_cell,
             CAST(floor(plate_loc_height / 0.25) AS INTEGER) AS height_cell, is_strike
      FROM taken WHERE plate_loc_side IS NOT NULL AND NOT isnan(plate_loc_side)
        AND plate_loc_height IS NOT NULL AND NOT isnan(plate_loc_height))
SELECT side_cell, height_cell, CAST(count(*) AS BIGINT) AS taken, CAST(sum(is_strike) AS BIGINT) AS strikes,
  sum(is_strike) / count(*) AS strike_rate, side_cell * 0.25 AS side_lo, height_cell * 0.25 AS height_lo
FROM c GROUP BY side_cell, height_cell"""


def nominal_zone_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taken pitches by inside/outside the rulebook box and by call."""
    t = taken(spark, data_dir).where(
        ~missing(F.col("plate_loc_side")) & ~missing(F.col("plate_loc_height")))
    return (t.groupBy(in_nominal_zone(F.col("plate_loc_side"), F.col("plate_loc_height")).alias("in_nominal_zone"),
                      "is_strike")
            .agg(F.count(F.lit(1)).alias("rows")))


NOMINAL_ZONE_AGREEMENT_SQL = f"""WITH {SILVER_CTE}
SELECT (abs(plate_loc_side) <= 0.71 AND plate_loc_height >= 1.5 AND plate_loc_height <= 3.5) AS in_nominal_zone,
  is_strike, CAST(count(*) AS BIGINT) AS rows
FROM taken WHERE plate_loc_side IS NOT NULL AND NOT isnan(plate_loc_side)
  AND plate_loc_height IS NOT NULL AND NOT isnan(plate_loc_height)
GROUP BY 1, 2"""


def zone_edge_strike_rate(spark: SparkSession, data_dir: str, step: float = 0.1) -> DataFrame:
    """Called-strike rate by signed distance to the rulebook zone's edge, in `step`-foot bins.

    The distance is max(|side| - 0.71, 1.5 - height, height - 3.5): negative inside
    the box, positive outside. It shows how sharply calls change at the edge.
    Pitches without both locations are left out.
    """
    t = taken(spark, data_dir).where(
        ~missing(F.col("plate_loc_side")) & ~missing(F.col("plate_loc_height")))
    d = F.greatest(F.abs("plate_loc_side") - F.lit(config.ZONE_HALF_WIDTH),
                   F.lit(config.ZONE_BOTTOM) - F.col("plate_loc_height"),
                   F.col("plate_loc_height") - F.lit(config.ZONE_TOP))
    binned = t.select(F.floor(d / F.lit(step)).cast("int").alias("edge_bin"), "is_strike")
    return (binned.groupBy("edge_bin")
            .agg(F.count(F.lit(1)).alias("taken"), F.sum("is_strike").cast("long").alias("strikes"))
            .select("edge_bin", (F.col("edge_bin") * step).alias("distance_lo"), "taken", "strikes",
                    (F.col("strikes") / F.col("taken")).alias("strike_rate")))


ZONE_EDGE_STRIKE_RATE_SQL = f"""WITH {SILVER_CTE},
d AS (SELECT CAST(floor(greatest(abs(plate_loc_side) - 0.71, 1.5 - plate_loc_height, plate_loc_height - 3.5)
             / 0.1) AS INTEGER) AS edge_bin, is_strike
      FROM taken WHERE plate_loc_side IS NOT NULL AND NOT isnan(plate_loc_side)
        AND plate_loc_height IS NOT NULL AND NOT isnan(plate_loc_height))
SELECT edge_bin, edge_bin * CAST(0.1 AS DOUBLE) AS distance_lo, CAST(count(*) AS BIGINT) AS taken,
  CAST(sum(is_strike) AS BIGINT) AS strikes, sum(is_strike) / count(*) AS strike_rate
FROM d GROUP BY edge_bin"""
