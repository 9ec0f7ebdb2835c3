"""Text quality scores from a factorisation machine over hashed words, structure statistics and length.

Besides a weight, every feature has a short vector; the dot product of two such vectors is the weight of
the two features occurring together. The sum over all pairs is half the difference between the square of
the sum and the sum of the squares, so a score costs time in proportion to the features, not the pairs.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plateline.llm.scratch import Scratch
from plateline.llm.words import chunks, word_hashes

WORD_BITS = 11
RANK = 8
TRAINING_ROWS = 8192
_CLASSES = [range(65, 91), range(97, 123), range(48, 58), b" \t\r", b"\n", b".,;:", b"!?", b"#$%&*|<>{}[]=_~^\\/", range(128, 256)]
_CLASS_OF = np.array([[b in c for c in _CLASSES] for b in range(256)], np.float32)


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: frequency of hashed words, shares of character classes, and measures of length and repetition."""
    rows = []
    for lo, hi in chunks(texts):
        hashes, first = word_hashes(texts[lo:hi])
        n = np.diff(first)
        doc = np.repeat(np.arange(hi - lo), n)
        slot = doc * (1 << WORD_BITS) + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        counts = np.bincount(slot, minlength=(hi - lo) << WORD_BITS).reshape(hi - lo, -1)
        share = counts / np.maximum(n, 1)[:, None]
        size = np.array([len(t or b"") for t in texts[lo:hi]])
        chars = np.array([np.bincount(np.frombuffer(t or b"", np.uint8), minlength=256) for t in texts[lo:hi]]) @ _CLASS_OF
        extra = np.column_stack([
            chars / np.maximum(size, 1)[:, None], np.log1p(n), np.log1p(size), size / np.maximum(n, 1),
            (share ** 2).sum(1), (counts > 0).sum(1) / np.maximum(np.minimum(n, 1 << WORD_BITS), 1)])
        rows.append(np.hstack([np.sqrt(share), extra]).astype(np.float32))
    return np.vstack(rows) if rows else np.zeros((0, (1 << WORD_BITS) + len(_CLASSES) + 5), np.float32)


def _margin(x: np.ndarray, model: dict, squares: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    sums, squares = x @ model["pairs"], x ** 2 if squares is None else squares
    return model["bias"] + x @ model["weights"] + 0.5 * (sums ** 2 - squares @ (model["pairs"] ** 2)).sum(1), sums


def fit(x: np.ndarray, label: np.ndarray, steps: int = 150, rate: float = 0.02, penalty: float = 0.1) -> dict:
    """Weights that minimise the logistic loss, by Adam over all rows in every step. `x` is scaled in place, to save memory."""
    rng = np.random.default_rng(0)
    centre, scale = (x.mean(0), x.std(0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    x -= centre
    x /= scale
    squares, n = x.clip(-8, 8, out=x) ** 2, max(len(x), 1)
    prior = (label.sum() + 1) / (len(label) + 2)
    model = {"bias": np.float32(np.log(prior / (1 - prior))), "weights": np.zeros(x.shape[1], np.float32),
             "pairs": (rng.normal(0, 0.01, (x.shape[1], RANK)) * bool(len(x))).astype(np.float32)}
    means = {k: 0.0 for k in model}
    spreads = {k: 0.0 for k in model}
    for step in range(1, steps + 1) if len(x) else ():
        margin, sums = _margin(x, model, squares)
        error = ((1 / (1 + np.exp(-margin)) - label) / n).astype(np.float32)
        slopes = {"bias": error.sum(), "weights": x.T @ error + penalty * model["weights"],
                  "pairs": x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * model["pairs"] + penalty * model["pairs"]}
        for k, g in slopes.items():
            means[k] = 0.9 * means[k] + 0.1 * g
            spreads[k] = 0.99 * spreads[k] + 0.01 * g ** 2
            change = means[k] / (1 - 0.9 ** step) / (np.sqrt(spreads[k] / (1 - 0.99 ** step)) + 1e-8)
            model[k] = np.float32(model[k] - rate / (10 if k != "bias" else 1) * change)
    return model | {"centre": centre, "scale": scale, "rows": len(x)}


def predict(x: np.ndarray, model: dict) -> np.ndarray:
    """Probability of label 1 for each row of features."""
    return 1 / (1 + np.exp(-_margin(((x - model["centre"]) / model["scale"]).clip(-8, 8).astype(np.float32), model)[0].astype(float)))


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict:
    """Fit the machine on texts of `docs` whose doc_id has a quality label (0 or 1) in `labels`.

    At most `rows` labels of these texts are used, the first by a hash of doc_id; contradictory labels count
    as 0, null ones not at all. Without any labelled text every score is one half, and the model's `rows` is 0.
    """
    chosen = (labels.filter("doc_id is not null and quality is not null").join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    Scratch(docs.sparkSession, "quality")

    def extract(batches):
        for batch in batches:
            x = features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("_label"),
                                              pa.array([r.tobytes() for r in x], pa.binary())], ["doc_id", "label", "x"])

    def learn(frames):
        import pandas as pd
        data = pd.concat(list(frames)).sort_values(["doc_id", "x"])
        label, x = data["label"].to_numpy(np.float32), np.frombuffer(bytearray().join(data.pop("x")), np.float32).reshape(len(data), -1)
        yield pd.DataFrame({"model": [pickle.dumps(fit(x, label))]})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sample = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("_label").cast("int"))
              .mapInArrow(extract, "doc_id long, label int, x binary"))
    found = sample.repartition(1).mapInPandas(learn, "model binary").collect() if chosen.head(1) else []
    return pickle.loads(found[0].model) if found else fit(features([]), np.zeros(0))


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """`docs` with a column `score`: the probability that a text is of good quality. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            out = {c: batch.column(c) for c in batch.schema.names if c != "_text"}
            scores = [predict(features(texts[lo:hi]), shared.value) for texts in [batch.column("_text").to_pylist()]
                      for lo, hi in chunks(texts)]
            yield pa.RecordBatch.from_pydict(out | {"score": pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())})

    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"], F.col("text").cast("binary").alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text"] + ["score double"])
    return rows.mapInArrow(run, schema)


def held_out(doc_id="doc_id"):
    """Documents set aside for testing: every fourth by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Every document's score and decision, from a model that never saw the held-out documents' labels."""
    model = train_quality_model(docs, labels.filter(~held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
