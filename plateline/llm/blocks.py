"""Compare the members of groups of any size: each group is cut into blocks that separate tasks can hold.

A member is at home in one block and a guest in all earlier blocks of its group, so every pair of a
group meets in exactly one block. A task keeps one block's home rows in memory and streams the guests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def into_blocks(members: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """`members` with columns `block` and `guest` added, one row for each block that a member visits."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block_rows).alias("_blocks"))
    home = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (members.join(sizes, group).withColumn("_home", home)
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_home"))))
            .withColumn("guest", F.col("block") < F.col("_home")).drop("_blocks", "_home"))


def by_block(blocked: DataFrame, group: str) -> DataFrame:
    """Bring every block together, home rows first."""
    return blocked.repartition(group, "block").sortWithinPartitions(group, "block", "guest")


def runs(batches: Iterable[pa.RecordBatch], group: str, rows: int = 1024) -> Iterator[tuple[bool, bool, pa.RecordBatch]]:
    """Slices of one block each, of up to `rows` rows, as (a new block begins, rows are guests, slice)."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                         for c in (group, "block", "guest")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(keys[:2, a])
            for lo in range(a, b, rows):
                yield key != last, bool(keys[2, a]), batch.slice(lo, min(rows, b - lo))
                last = key


class Forest:
    """Union-find over the members seen in one block; keeps one edge per union."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.setdefault(x, x)) != x:
            self.parent[x] = x = self.parent[up]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b
