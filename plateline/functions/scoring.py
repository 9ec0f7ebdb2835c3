"""Column expressions for labels, decisions and the fixed scorer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateline import config


def no_nan(c: Column) -> Column:
    """NaN as null, so that null-aware aggregates and coalesce treat both alike."""
    return F.nanvl(c, F.lit(None).cast("double"))


def missing(c: Column) -> Column:
    """True when a double is null or NaN."""
    return c.isNull() | F.isnan(c)


def strike_label(call: Column, positive: str = config.STRIKE_CALL) -> Column:
    """1 for the strike call, 0 for anything else (apply to taken pitches only)."""
    return (call == F.lit(positive)).cast("int")


def actual_outcome(call: Column,
                   positive: str = config.STRIKE_CALL,
                   negatives: Sequence[str] = config.BALL_CALLS) -> Column:
    """1 for a called strike, 0 for a called ball, null for any other or missing call."""
    return (F.when(call == F.lit(positive), F.lit(1))
            .when(call.isin(*negatives), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def threshold_decision(p: Column, threshold: float = 0.5) -> Column:
    """Class 1 when p >= threshold (inclusive)."""
    return (p >= F.lit(threshold)).cast("int")


def in_nominal_zone(side: Column, height: Column) -> Column:
    """Inside the rulebook box, bounds included."""
    return ((F.abs(side) <= F.lit(config.ZONE_HALF_WIDTH))
            & (height >= F.lit(config.ZONE_BOTTOM)) & (height <= F.lit(config.ZONE_TOP)))


def _side_height(side: Column, height: Column) -> tuple[Column, Column]:
    s = F.coalesce(no_nan(side), F.lit(0.0))
    h = F.coalesce(no_nan(height), F.lit(2.5))
    return s, h


def fixed_score(side: Column, height: Column) -> Column:
    """A fixed strike scorer with known values, used to check evaluation code.

    With d = max(|side|/0.71, |height-2.5|), p = floor(1000/(1+d^4)+0.5)/1002 + 1/1002,
    reading a missing side as 0 and a missing height as 2.5. It ties often on purpose.
    """
    s, h = _side_height(side, height)
    d = F.greatest(F.abs(s) / F.lit(0.71), F.abs(h - F.lit(2.5)))
    return F.floor(F.lit(1000.0) / (F.lit(1.0) + F.pow(d, F.lit(4.0))) + F.lit(0.5)) / F.lit(1002.0) \
        + F.lit(1.0) / F.lit(1002.0)


def fixed_tree_attributions(side: Column, height: Column) -> tuple[Column, Column]:
    """Attributions (log-odds) of a fixed two-split tree over side and height.

    The root splits on side <= 0 (leaf -1, cover 50); otherwise height <= 2.5 gives
    leaf 1 and the rest leaf 3 (cover 25 each). The base value is 0.5.
    """
    s, h = _side_height(side, height)
    left = s <= F.lit(0.0)
    low = h <= F.lit(2.5)
    side_attr = (F.when(left & low, -1.25).when(left, -1.75).when(low, 1.25).otherwise(1.75))
    height_attr = (F.when(left & low, -0.25).when(left, 0.25).when(low, -0.75).otherwise(0.75))
    return side_attr.cast("double"), height_attr.cast("double")


FIXED_TREE_BASE_VALUE = 0.5
