"""Domain constants for pitch-tracking data and the called-strike model.

Everything baseball-specific lives here so the operators can stay generic:
they take key, feature and label column lists as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Typed silver fields in silver column order: (CSV header name, silver name, type).
# Types are "int", "double", "date" or "string".
TYPED_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("PitchNo", "pitch_no", "int"),
    ("Date", "game_date", "date"),
    ("PitcherId", "pitcher_id", "string"),
    ("PitcherThrows", "pitcher_throws", "string"),
    ("PitcherTeam", "pitcher_team", "string"),
    ("BatterId", "batter_id", "string"),
    ("BatterSide", "batter_side", "string"),
    ("BatterTeam", "batter_team", "string"),
    ("CatcherId", "catcher_id", "string"),
    ("CatcherThrows", "catcher_throws", "string"),
    ("Inning", "inning", "int"),
    ("Top/Bottom", "inning_half", "string"),
    ("PAofInning", "pa_of_inning", "int"),
    ("PitchofPA", "pitch_of_pa", "int"),
    ("Outs", "outs", "int"),
    ("Balls", "balls", "int"),
    ("Strikes", "strikes", "int"),
    ("Count", "count", "string"),
    ("TaggedPitchType", "tagged_pitch_type", "string"),
    ("AutoPitchType", "auto_pitch_type", "string"),
    ("PitchCall", "pitch_call", "string"),
    ("KorBB", "kor_bb", "string"),
    ("TaggedHitType", "tagged_hit_type", "string"),
    ("AutoHitType", "auto_hit_type", "string"),
    ("PlayResult", "play_result", "string"),
    ("OutsOnPlay", "outs_on_play", "int"),
    ("RunsScored", "runs_scored", "int"),
    ("RelSpeed", "rel_speed", "double"),
    ("VertRelAngle", "vert_rel_angle", "double"),
    ("HorzRelAngle", "horz_rel_angle", "double"),
    ("SpinRate", "spin_rate", "double"),
    ("SpinAxis", "spin_axis", "double"),
    ("Tilt", "tilt", "string"),
    ("RelHeight", "rel_height", "double"),
    ("RelSide", "rel_side", "double"),
    ("Extension", "extension", "double"),
    ("VertBreak", "vert_break", "double"),
    ("InducedVertBreak", "induced_vert_break", "double"),
    ("HorzBreak", "horz_break", "double"),
    ("PlateLocHeight", "plate_loc_height", "double"),
    ("PlateLocSide", "plate_loc_side", "double"),
    ("ZoneSpeed", "zone_speed", "double"),
    ("VertApprAngle", "vert_appr_angle", "double"),
    ("HorzApprAngle", "horz_appr_angle", "double"),
    ("ZoneTime", "zone_time", "double"),
    ("EffectiveVelo", "effective_velo", "double"),
    ("pfxx", "pfx_x", "double"),
    ("pfxz", "pfx_z", "double"),
    ("ExitSpeed", "exit_speed", "double"),
    ("Angle", "launch_angle", "double"),
    ("Direction", "direction", "double"),
    ("HitSpinRate", "hit_spin_rate", "double"),
    ("Distance", "distance", "double"),
    ("LastTrackedDistance", "last_tracked_distance", "double"),
    ("Bearing", "bearing", "double"),
    ("HangTime", "hang_time", "double"),
)

STANDARD_CSV_FIELDS: tuple[str, ...] = tuple(f[0] for f in TYPED_FIELDS)
SILVER_FIELDS: tuple[str, ...] = tuple(f[1] for f in TYPED_FIELDS)
FIELD_TYPES: dict[str, str] = {f[1]: f[2] for f in TYPED_FIELDS}

# Natural pitch key; there is no game id, and any part may be null.
KEY: tuple[str, ...] = (
    "game_date", "pitcher_id", "batter_id", "inning", "inning_half", "pa_of_inning", "pitch_of_pa",
)

# Model features, in the order the model sees them.
FEATURES: tuple[str, ...] = (
    "plate_loc_height", "plate_loc_side", "rel_speed", "zone_speed", "effective_velo",
    "rel_height", "rel_side", "extension", "vert_rel_angle", "horz_rel_angle",
    "spin_rate", "spin_axis", "vert_break", "induced_vert_break", "horz_break",
    "pfx_x", "pfx_z", "vert_appr_angle", "horz_appr_angle",
)

# Columns that identify a gold prediction besides its features.
ID_COLS: tuple[str, ...] = (
    "game_date", "pitcher_id", "pitcher_team", "batter_id", "batter_team", "inning",
    "inning_half", "pa_of_inning", "pitch_of_pa", "tagged_pitch_type", "pitch_call",
)

# Umpire calls on taken pitches (exact text): the strike call and the two ball calls.
STRIKE_CALL = "StrikeCalled"
BALL_CALLS: tuple[str, ...] = ("BallCalled", "BallinDirt")
TAKEN_CALLS: tuple[str, ...] = (STRIKE_CALL,) + BALL_CALLS

LABEL = "is_strike"

# Nominal rulebook zone in feet: half the plate's width and the height band.
ZONE_HALF_WIDTH = 0.71
ZONE_BOTTOM = 1.5
ZONE_TOP = 3.5

# Lineage carried from bronze into silver.
LINEAGE_COLS: tuple[str, ...] = (
    "file_name", "file_path", "file_modification_time", "file_batch_time", "last_update_time",
)

GOLD_COLS: tuple[str, ...] = ID_COLS + FEATURES + (
    "strike_probability", "predicted_is_strike", "actual_is_strike", "model_version", "scored_at",
)

DEFAULT_MODEL_NAME = "strike_predictor"
PROD_ALIAS = "prod"
CHALLENGER_ALIAS = "challenger"


@dataclass(frozen=True)
class SearchSpace:
    """Ranges of the boosted-tree hyperparameter search (inclusive)."""

    n_estimators: tuple[int, int] = (100, 600)
    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample_bytree: tuple[float, float] = (0.6, 1.0)
    min_child_weight: tuple[int, int] = (1, 10)
    gamma: tuple[float, float] = (0.0, 5.0)
    reg_lambda: tuple[float, float] = (0.001, 10.0)


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters of one boosted-tree fit, in the search's own terms."""

    n_estimators: int = 200
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    min_child_weight: int = 1
    gamma: float = 0.0
    reg_lambda: float = 1.0

    def as_dict(self) -> dict:
        return {
            "n_estimators": self.n_estimators, "max_depth": self.max_depth,
            "learning_rate": self.learning_rate, "subsample": self.subsample,
            "colsample_bytree": self.colsample_bytree, "min_child_weight": self.min_child_weight,
            "gamma": self.gamma, "reg_lambda": self.reg_lambda,
        }


@dataclass(frozen=True)
class FlowConfig:
    """Where the layers of one workspace live, and how its model is named."""

    root: str
    model_name: str = DEFAULT_MODEL_NAME
    n_trials: int = 30
    seed: int = 42
    test_fraction: float = 0.25
    key: tuple[str, ...] = KEY
    features: tuple[str, ...] = FEATURES
    params_grid: SearchSpace = field(default_factory=SearchSpace)
    #: Slices of the silver and gold tables when they are created: by month or day, each in so many buckets.
    slice_grain: str = "month"
    slice_buckets: int = 4

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def silver_changes(self) -> str:
        return self.path("silver_changes")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def run_log(self) -> str:
        return self.path("flow_runs")

    @property
    def withdrawn(self) -> str:
        return self.path("withdrawn_files")

    @property
    def headers(self) -> str:
        return self.path("bronze_headers")

    @property
    def registry(self) -> str:
        return self.path("registry")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")
