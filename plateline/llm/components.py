"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from plateline.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Smallest node reachable from every node of `edges` (a, b): one row (node, component) per node with a link.

    Alternates two steps until nothing changes: every node points its larger neighbours, then its
    smaller ones, at the smallest node it knows. Both keep the graph's components, and each is an
    aggregation and a join, so a node with very many neighbours is never gathered anywhere.
    Self-loops and null ends are ignored.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.filter("a > b").distinct()

    def mark(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1000003)).first()

    current = scratch.save(tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                           f"{name}-0")
    before, k = mark(current), 0
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = tidy(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        ).alias("e")).select("e.a", "e.b")
        k += 1
        current = scratch.save(tidy(smaller), f"{name}-{k}")
        after = mark(current)
        scratch.drop(f"{name}-{k - 1}")
        if after == before:
            break
        before = after
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
