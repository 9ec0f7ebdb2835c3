"""Reports of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from plateline.llm import bpe, lattice_lm, line_dedup, minhash_dedup, mixing, packing, pseudonyms, quality, vector_dedup, vector_search


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document, beside its source's target."""
    return mixing.mixture_report(_table(spark, sf_dir, "documents"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings connected by cosines of 0.9 or more."""
    return vector_dedup.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the lines that three or more documents share."""
    return line_dedup.shared_line_digest(_table(spark, sf_dir, "documents"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with a quarter of the labels held out."""
    return quality.quality_report(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.token_digest(_table(spark, sf_dir, "documents"), ranks)


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by an overlap of 85 % of their three-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, sf_dir, "documents"), width=3, percent=85)


def pseudonymous_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in PSEUDONYM_KEY or a fixed one for trials."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, os.environ.get("PSEUDONYM_KEY", "trial"))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, with a tenth of them held out of the word counts."""
    pieces = lattice_lm.piece_weights(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return lattice_lm.likelihood_report(_table(spark, sf_dir, "documents"), pieces)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document's tokens lie when all documents are packed into sequences of 4,096 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.packing_digest(_table(spark, sf_dir, "documents"), f.read())
