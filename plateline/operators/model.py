"""Class-weighted boosted-tree strike classifier as an MLlib pipeline.

The saved pipeline carries its own missing-value handling: a SQL stage fills
null or NaN features with training medians (0 for a feature with none) and
adds a 0/1 missing flag per feature, so the trees can route missing values,
and scoring a row with gaps needs nothing outside the model. The trees are grown
by `operators.boosting` in one task per fit, from a bounded sample of the training
rows, so many fits run side by side; they are stored as an MLlib booster, which
scores in the JVM: no Python runs per row.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateline.config import BoostParams
from plateline.operators import boosting
from plateline.session import new_workspace, ship_package

LABEL_D = "_label"
WEIGHT = "_weight"
FEATURE_VECTOR = "_features"
MAX_BINS = 64
#: Trees are grown from at most so many training rows, the first by a hash of the row. Class weights,
#: medians and all metrics come from all rows.
TRAINING_ROWS = 262_144


def impute_statement(features: Sequence[str], medians: dict[str, float]) -> str:
    """SQL of the stage that fills missing values and adds missing flags."""
    filled = [f"coalesce(nanvl(`{f}`, CAST(NULL AS DOUBLE)), CAST({float(medians.get(f) or 0.0)!r} AS DOUBLE))"
              f" AS `{f}__filled`" for f in features]
    flags = [f"CASE WHEN `{f}` IS NULL OR isnan(`{f}`) THEN 1.0 ELSE 0.0 END AS `{f}__missing`" for f in features]
    return "SELECT *, " + ", ".join(filled + flags) + " FROM __THIS__"


def input_columns(features: Sequence[str]) -> list[str]:
    """Columns of the model's feature vector: filled values, then missing flags."""
    return [f"{f}__filled" for f in features] + [f"{f}__missing" for f in features]


def credit_map(features: Sequence[str]) -> list[int]:
    """Reported feature index of each vector slot: a flag's effect goes to its feature."""
    n = len(features)
    return list(range(n)) + list(range(n))


def check_params(p: BoostParams) -> None:
    if p.n_estimators < 1 or p.max_depth < 1:
        raise ValueError(f"bad tree counts in {p}")
    if not (0 < p.subsample <= 1 and 0 < p.colsample_bytree <= 1):
        raise ValueError(f"sampling rates must lie in (0, 1]: {p}")
    if p.learning_rate <= 0 or p.gamma < 0 or p.reg_lambda < 0 or p.min_child_weight < 0:
        raise ValueError(f"bad regularisation in {p}")


class Booster(GBTClassificationModel):
    """An MLlib booster that wraps its trees for Python only when they are asked for.

    Looking up any parameter reads all attributes but properties. The parent's `trees` isn't one, so
    each fit would wrap hundreds of trees, one after the other for all fits of a search.
    """

    @property
    def trees(self) -> list:
        return GBTClassificationModel.trees.func(self)

    @classmethod
    def load(cls, path: str) -> Booster:
        loaded = cls(SparkSession.active()._jvm.org.apache.spark.ml.classification.GBTClassificationModel.load(path))
        loaded._transfer_params_from_java()
        return loaded


def booster_form(spark: SparkSession, n_inputs: int) -> tuple[str, str]:
    """How MLlib describes a saved booster and each of its trees, taken from one fitted on two rows."""
    folder = new_workspace(spark, "form")
    two = spark.createDataFrame([(float(k), Vectors.dense([float(k)] * n_inputs)) for k in (0, 1)], [LABEL_D, FEATURE_VECTOR])
    GBTClassifier(featuresCol=FEATURE_VECTOR, labelCol=LABEL_D, maxIter=1, maxDepth=1).fit(two.coalesce(1)).save(folder)
    return spark.read.text(f"{folder}/metadata").first()[0], spark.read.parquet(f"{folder}/treesMetadata").first()[1]


def as_booster(spark: SparkSession, nodes: DataFrame, params: BoostParams, form: tuple[str, str], seed: int,
               folder: str) -> GBTClassificationModel:
    """Store trees (`boosting.NODE_SCHEMA`) in the saved form of an MLlib booster and load it.

    MLlib doubles the sum of its trees to get log-odds, so the leaves hold half their value.
    """
    header = json.loads(form[0])
    header["numTrees"] = params.n_estimators
    header["paramMap"] |= {"maxIter": params.n_estimators, "maxDepth": params.max_depth, "stepSize": params.learning_rate,
                           "subsamplingRate": params.subsample, "maxBins": MAX_BINS, "seed": seed}
    spark.createDataFrame([(json.dumps(header),)], "value string").coalesce(1).write.text(f"{folder}/booster/metadata")
    spark.range(0, params.n_estimators, 1, 1).select(F.col("id").cast("int").alias("_1"), F.lit(form[1]).alias("_2"), F.lit(1.0).alias("_3")) \
        .write.parquet(f"{folder}/booster/treesMetadata")

    half, leaf = F.col("value") / 2, F.col("left") < 0
    threshold = F.when(leaf, F.array().cast("array<double>")).otherwise(F.array("threshold"))
    split = F.struct(F.col("feature").alias("featureIndex"), threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    nodes.select(F.col("tree").alias("treeID"), F.struct(
        "id", half.alias("prediction"), F.lit(0.0).alias("impurity"),
        F.array("cover", F.col("cover") * half, F.col("cover") * half * half).alias("impurityStats"), F.col("n").alias("rawCount"), "gain",
        F.col("left").alias("leftChild"), F.col("right").alias("rightChild"), split.alias("split")).alias("nodeData")) \
        .write.parquet(f"{folder}/booster/data")
    return Booster.load(f"{folder}/booster")


@dataclass
class TrainingInput:
    """A weighted sample of the training rows, ready for any number of fits."""

    frame: DataFrame
    features: tuple[str, ...]
    medians: dict[str, float]
    scale_pos_weight: float
    form: tuple[str, str]


def _likely_first(df: DataFrame, order: Column, rows: int, of: int) -> DataFrame:
    """`df` without most rows that can't be among the first `rows` by the hash `order`, so that one task needn't sort all `of` rows."""
    share = (rows + 10 * math.sqrt(rows)) / of
    if share >= 1:
        return df
    near = df.where(order <= int(share * 2 ** 64) - 2 ** 63)
    # Equal rows have equal hashes, so with many of them the share may hold too few.
    return near if near.count() >= rows else df


def prepare_training(train: DataFrame, features: Sequence[str], label: str,
                     medians: dict[str, float], rows: int = TRAINING_ROWS) -> TrainingInput:
    """Add label and class weight columns and cache at most `rows` rows in one partition.

    Positives weigh training negatives over training positives, counted over all rows. The
    sample and its order depend on the rows alone, so a fit with the same seed repeats exactly.
    """
    counts = {int(r[label]): int(r["n"]) for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    if pos == 0 or neg == 0:
        raise ValueError(f"training needs both classes; got {pos} positives and {neg} negatives")
    spw = neg / pos
    order = F.xxhash64(*train.columns, *[F.col(c).isNull() for c in train.columns])
    frame = (_likely_first(train, order, rows, pos + neg).select(order.alias("_order"), *features, F.col(label).cast("double").alias(LABEL_D),
                          F.when(F.col(label) == 1, F.lit(spw)).otherwise(F.lit(1.0)).alias(WEIGHT))
             .orderBy("_order", LABEL_D, *features).limit(rows).drop("_order").coalesce(1).persist())
    frame.count()
    return TrainingInput(frame, tuple(features), medians, spw, booster_form(train.sparkSession, 2 * len(features)))


def fit(ti: TrainingInput, params: BoostParams, seed: int = 42, scratch: str | None = None) -> PipelineModel:
    """Grow boosted trees in one task and return them behind imputation and assembly, as one pipeline."""
    check_params(params)
    spark = ti.frame.sparkSession
    ship_package(spark)
    impute = SQLTransformer(statement=impute_statement(ti.features, ti.medians))
    assemble = VectorAssembler(inputCols=input_columns(ti.features), outputCol=FEATURE_VECTOR)

    def grow(batches):
        parts = [(np.stack(b["x"].to_numpy()), b[LABEL_D].to_numpy(), b[WEIGHT].to_numpy()) for b in batches if len(b)]
        yield boosting.grow(*map(np.concatenate, zip(*parts)), params, seed, MAX_BINS)

    rows = assemble.transform(impute.transform(ti.frame)).select(vector_to_array(FEATURE_VECTOR).alias("x"), LABEL_D, WEIGHT)
    folder = scratch or new_workspace(spark, "trees")
    booster = as_booster(spark, rows.mapInPandas(grow, boosting.NODE_SCHEMA), params, ti.form, seed, folder)
    return PipelineModel(stages=[impute, assemble, booster])


def predict_probability(model: PipelineModel, df: DataFrame, out: str = "strike_probability") -> DataFrame:
    """Positive-class probability of each row, all other columns kept."""
    scored = model.transform(df)
    extra = [c for c in scored.columns if c not in df.columns]
    return (scored.withColumn(out, vector_to_array(F.col("probability"))[1])
            .drop(*[c for c in extra if c != out]))


def booster(model: PipelineModel):
    return model.stages[-1]


def signature(df: DataFrame, features: Sequence[str]) -> str:
    """Input signature of a model: feature names and types, and the output."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return json.dumps({"inputs": [{"name": f, "type": fields.get(f, "double")} for f in features],
                       "outputs": [{"name": "strike_probability", "type": "double"}]})
