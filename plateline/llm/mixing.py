"""Mix sources to target shares of words by repeating or leaving out whole documents.

A source that should contribute c times its words gets every document floor(c) times, and once more
with probability c - floor(c). Dependent rounding settles those fractions in pairs: a random transfer
of expected words between two documents makes one of them certain, so the words that a source
contributes hardly vary. Groups of documents settle in parallel; each leaves at most one open
document, and the open ones meet in the next level of a tree until each source has one left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from plateline.llm.scratch import Scratch
from plateline.llm.words import WORD_PATTERN

GROUP_ROWS = 4096
MAX_REPEATS = 3
_ROW = "doc_id long, source string, size long, copy long, whole long, part double"


def word_count(text):
    """Number of words of a text column; null counts as empty."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD_PATTERN})"), F.lit(1))).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, n_docs) from rows (source, size).

    Sources in code point order, null last, take `weights` in turn and share all words by them. No
    target exceeds `max_repeats` times its source's words; what is over goes to the others by weight.
    One row per source is ordered in one task: sources are named collections, not data.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
              .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * float(max_repeats))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    # In order of cap / weight, the sources before some point are at their cap and the rest share one level.
    capped_before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped_before) / open_weight
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything))
            .select("source", "source_size", "n_docs",
                    F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target")))


def _draw(*parts) -> float:
    """A number in [0, 1) that depends only on `parts`."""
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=7).digest()) / 2**56


def _settle(seed: int, last: bool):
    """Round the fractions of one group, keeping the sum of size * part; at most one row stays open."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that small ones are left to even out what they miss.
        rows = rows.sort_values(["size", "order", "doc_id", "copy"], ascending=[False, True, True, True]).reset_index(drop=True)
        sizes, parts = rows["size"].clip(lower=1).tolist(), rows["part"].tolist()
        ids = list(zip(rows["doc_id"].tolist(), rows["copy"].tolist()))
        held = None
        for i, p in enumerate(parts):
            if not 0 < p < 1:
                continue
            if held is None:
                held = i
                continue
            a, b, q = sizes[held], sizes[i], parts[held]
            give, take = min(a * q, b * (1 - p)), min(a * (1 - q), b * p)
            if _draw(seed, ids[held], ids[i]) * (give + take) < take:
                q, p = (0.0 if give == a * q else q - give / a), (1.0 if give == b * (1 - p) else p + give / b)
            else:
                q, p = (1.0 if take == a * (1 - q) else q + take / a), (0.0 if take == b * p else p - take / b)
            parts[held], parts[i] = q, p
            held = held if 0 < q < 1 else i if 0 < p < 1 else None
        if last and held is not None:
            taken = float(_draw(seed, "last", ids[held]) < parts[held])
            over, parts[held] = sizes[held] * (taken - parts[held]), taken
            # It may be long. Others that could have gone either way make up for it, the largest that help first.
            for i, p in enumerate(rows["part"]):
                change = sizes[i] * (1 - 2 * parts[i])
                if i != held and 0 < p < 1 and abs(over + change) < abs(over):
                    parts[i], over = 1 - parts[i], over + change
        return rows.assign(part=parts)[["doc_id", "source", "size", "copy", "whole", "part"]]
    return run


def document_copies(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                    seed: int = 0) -> DataFrame:
    """How often the mix takes each document: rows (doc_id, source, size) with source_size, target and copies.

    Equal input gives equal copies, however Spark deals it out. Sources without words get no target
    and no copies. Rows that repeat a document count as further documents.
    """
    scratch = Scratch(sized.sparkSession, "mixing")
    sized = scratch.save(sized.select("doc_id", "source", "size"), "sizes")
    targets = scratch.save(source_targets(sized, weights, max_repeats), "targets")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    same = Window.partitionBy("doc_id", "source", "size").orderBy(F.lit(0))
    order = F.xxhash64(F.lit(seed), "doc_id", "size", "copy")

    def grouped(rows: DataFrame, counts: DataFrame) -> DataFrame:
        counts = counts.select(F.col("source").alias("_source"), F.ceil(F.col("n_docs") / GROUP_ROWS).alias("groups"))
        return (rows.join(counts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("order", order)
                .withColumn("group", F.pmod("order", "groups")).drop("_source", "groups"))

    named = targets.withColumnRenamed("source", "_source")
    rows = (sized.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copy", F.row_number().over(same).cast("long"))
            .select("doc_id", "source", "size", "copy", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")))
    settled, counts, level = [], targets, 0
    while True:
        most = counts.agg(F.max("n_docs")).first()[0] or 0
        last = most <= GROUP_ROWS
        done = scratch.save(grouped(rows, counts).groupBy("source", "group").applyInPandas(_settle(seed + level, last), _ROW),
                            f"level-{level}")
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(done.filter(~is_open))
        if last:
            break
        rows, level = done.filter(is_open), level + 1
        counts = rows.groupBy("source").agg(F.count("*").alias("n_docs"))
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return (result.join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "copy", "source_size", "target",
                    (F.col("whole") + F.col("part")).cast("long").alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of `docs` (doc_id, source, text, ...) as often as the mix takes it."""
    own = ["doc_id", "source", "_size"]
    sized = docs.withColumn("_size", word_count(F.col("text")))
    copies = document_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), weights, max_repeats, seed)
    copies = copies.filter("copies > 0").select(*[F.col(c.strip("_")).alias(f"_{k}") for k, c in enumerate(own)],
                                                F.col("copy").alias("_3"), "copies")
    numbered = sized.withColumn("_copy", F.row_number().over(Window.partitionBy(*own).orderBy("text")).cast("long"))
    match = F.col("_copy") == F.col("_3")
    for k, c in enumerate(own):
        match &= F.col(c).eqNullSafe(F.col(f"_{k}"))
    return (numbered.join(copies, match).withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document its words, those of its source, the source's target, and the words that the mix takes."""
    copies = document_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
