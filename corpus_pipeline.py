"""Prepare a training corpus: filter, deduplicate, mix and tokenise the `documents` of a folder of tables.

Each stage takes the session, its predecessor's documents and the folder of tables, and works on all of
them. `run` writes every stage's result as Parquet and reads it again, so a failed job repeats one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from plateline.llm import bpe, line_dedup, minhash_dedup, mixing, quality
from plateline.llm.scratch import Scratch


def _with_text_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of `docs`, with the character count, if there is one, following the text."""
    rows = changed.select(*[F.col(f"`{c}`") for c in docs.columns])
    return rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, scores below 0.7; without labelled ones keep all."""
    model = quality.train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model["rows"]:
        return docs
    return quality.score_quality(docs, model).filter("score >= 0.7").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them."""
    return _with_text_of(docs, line_dedup.drop_shared_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more."""
    dropped = minhash_dedup.near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and check that its ids decode to the same text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.round_trip(docs, ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", same.alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("shared_lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised training corpus made from the `documents` table in `sf_dir`."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), name)
        if k:
            scratch.drop(STAGES[k - 1][0])
    return docs
