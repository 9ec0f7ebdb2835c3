"""Nearest neighbours of many query vectors, found along shifted space-filling curves.

Vectors are projected to a few dimensions in several ways, each with its own shift, and sorted along a
Hilbert curve. Neighbours in a window of each order are merged and ranked by their true distance. The
best distances found then bound the search: a stretch of the first curve is searched in full only if
its centre and radius allow a nearer vector. So the result is exact; the curves decide how much work it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from plateline.llm.blocks import by_block, runs
from plateline.llm.scratch import Scratch
from plateline.llm.vectors import matrix, usable

CURVES, DIMENSIONS, BITS = 4, 8, 7
WINDOW_ROWS = 128
STRETCH_ROWS = 4096
MAX_STRETCHES = 1024
QUERY_ROWS = 4096
_ROW = "stretch long, block long, guest boolean, vec_id long, v array<double>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of grid coordinates (below 2^bits) along the Hilbert curve through the grid."""
    x, dims = cells.astype(np.int64).copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            turned = (x[:, i] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(turned, low, swap)
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[:, i] >> level) & 1)
    return key


def _curves(width: int, spread: float):
    def run(batches):
        rng = np.random.default_rng(11)
        for batch in batches:
            v = matrix(batch.column("v"), width)
            rng = np.random.default_rng(11)
            for curve in range(CURVES):
                axes, shift = rng.normal(size=(width, DIMENSIONS)), rng.uniform(0, 1, DIMENSIONS)
                cells = ((v @ axes / spread / 8 + 0.5) * (1 << BITS) + shift * 8).clip(0, (1 << BITS) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([curve] * len(v), pa.int32()), pa.array(hilbert_keys(cells, BITS)), batch.column("vec_id"), batch.column("v")],
                    ["curve", "key", "vec_id", "v"])
    return run


def _numbered(batches):
    """Number the rows of a sorted partition."""
    part, done = TaskContext.get().partitionId(), 0
    for batch in batches:
        row = np.arange(done, done + batch.num_rows)
        done += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([part] * len(row), pa.int32()), pa.array(row), *(batch.column(c) for c in ("curve", "vec_id", "v"))],
                                         ["part", "row", "curve", "vec_id", "v"])


def _nearest(width: int, k: int):
    """The k nearest of each block's guests for each query at home there, ties to the smaller id.

    A fast form of the distance picks the guests that may be among them, with room for its rounding errors;
    only these are measured exactly.
    """
    def out(home, found):
        kept = [i for i, (ids, _) in enumerate(found) if len(ids)]
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(home[kept], [len(found[i][0]) for i in kept])), pa.array(np.concatenate([found[i][0] for i in kept])),
                                              pa.array(np.concatenate([found[i][1] for i in kept]))], ["query_id", "vec_id", "score"])

    def run(batches):
        home, found = np.zeros(0, np.int64), []
        for new, guests, part in runs(batches, "stretch"):
            ids, v = part.column("vec_id").to_numpy(), matrix(part.column("v"), width)
            if new:
                yield from out(home, found)
                home, q, found, bound = ids[:0], v[:0], [], np.zeros(0)
            if not guests:
                home, q, bound = np.append(home, ids), np.concatenate([q, v]), np.append(bound, np.full(len(ids), np.inf))
                found += [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)
            elif len(home):
                squares = (q ** 2).sum(1)[:, None] + (v ** 2).sum(1)
                far = squares - 2 * q @ v.T
                limit = np.minimum(bound, np.partition(far, k - 1, 1)[:, k - 1]) if len(v) >= k else bound
                near = far <= (limit + 1e-9 * squares.max(1))[:, None]
                for i in np.flatnonzero(near.any(1)):
                    exact = np.append(found[i][1], np.sqrt(((v[near[i]] - q[i]) ** 2).sum(1)))
                    both = np.append(found[i][0], ids[near[i]])
                    order = np.lexsort((both, exact))[:k]
                    found[i] = both[order], exact[order]
                    bound[i] = exact[order[-1]] ** 2 if len(order) == k else np.inf
        yield from out(home, found)
    return run


def _wanted_stretches(width: int, stretches, queries_per_block):
    """Send each query, with the bound it has, to the stretches that may hold a nearer vector."""
    def run(batches):
        centres, radii = stretches.value
        for batch in batches:
            if not batch.num_rows:
                continue
            q, bound = matrix(batch.column("v"), width), batch.column("bound").to_numpy(zero_copy_only=False)
            apart = np.sqrt(np.maximum((q ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * q @ centres.T, 0))
            row, stretch = np.nonzero(apart - radii - 1e-6 <= np.where(np.isnan(bound), np.inf, bound)[:, None])
            sent = batch.take(pa.array(row))
            block = sent.column("vec_id").to_numpy() // 7 % queries_per_block
            yield pa.RecordBatch.from_arrays([pa.array(stretch), pa.array(block, pa.int64()), pa.array([False] * len(row)), sent.column("vec_id"),
                                              sent.column("v")], ["stretch", "block", "guest", "vec_id", "v"])
    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The k nearest other vectors, by Euclidean distance, of each row of `vectors` (vec_id, embedding) where `is_query` holds.

    Returns query_id, rank (from 1), vec_id and score (the distance), ties to the smaller vec_id; fewer
    rows if there are fewer vectors. Vectors that are null, zero or hold null or non-finite numbers take
    no part; shorter ones count as filled up with zeros. Rows that repeat a vec_id and its vector count once.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-search")
    rows = scratch.save(usable(vectors).distinct(), "usable")
    # Of equal vectors no more than k + 1 can be among anyone's nearest: those with the smallest ids.
    rank = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    copies = rows.withColumn("nth", rank).filter(F.col("nth") <= k + 1)
    unique = scratch.save(copies.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.collect_list("vec_id").alias("ids")), "unique")
    n, width, power = unique.agg(F.count("*"), F.max(F.size("v")),
                                 F.avg(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()
    width = width or 1
    queries = scratch.save(rows.filter(is_query).select("vec_id", "v"), "queries")

    keyed = unique.select("vec_id", "v").mapInArrow(_curves(width, float(np.sqrt(power or 1.0))), "curve int, key long, vec_id long, v array<double>")
    ordered = scratch.save(keyed.repartitionByRange("curve", "key", "vec_id").sortWithinPartitions("curve", "key", "vec_id")
                           .drop("key").mapInArrow(_numbered, "part int, row long, curve int, vec_id long, v array<double>")
                           if n else spark.createDataFrame([], "part int, row long, curve int, vec_id long, v array<double>"), "ordered")
    sizes = ordered.groupBy("part").count().orderBy("part").collect()  # one row per partition
    offsets = dict(zip([r.part for r in sizes], np.cumsum([0, *(r["count"] for r in sizes)]).tolist()))
    offset = F.element_at(F.create_map(*[F.lit(x) for kv in offsets.items() for x in kv]), F.col("part")) if offsets else F.lit(0)
    place = ordered.withColumn("place", offset + F.col("row"))

    # Windows: each query looks at its own block of neighbours on every curve and at the blocks beside it.
    nearby = place.withColumn("stretch", F.floor(F.col("place") / WINDOW_ROWS))
    home = (queries.join(unique.select("v", F.col("vec_id").alias("first")), "v").join(nearby.select(F.col("vec_id").alias("first"), "stretch"), "first")
            .select(F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)])).alias("stretch"), F.lit(0).cast("long").alias("block"),
                    F.lit(False).alias("guest"), "vec_id", "v").distinct())
    guests = nearby.select("stretch", F.lit(0).cast("long").alias("block"), F.lit(True).alias("guest"), "vec_id", "v")
    result = "query_id long, vec_id long, score double"
    close = scratch.save(by_block(home.unionByName(guests), "stretch").mapInArrow(_nearest(width, k + 1), result).distinct(), "windows")
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    bounds = close.withColumn("nth", nth).filter(F.col("nth") == k + 1).select(F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))

    # Stretches of the first curve that may hold something nearer than the bound are searched in full.
    rows_each = max(STRETCH_ROWS, -(-n // MAX_STRETCHES))
    line = place.filter("curve = 0").withColumn("stretch", F.floor(F.col("place") / rows_each))
    first = line.filter(F.col("place") % rows_each == 0).select("stretch", "v").orderBy("stretch").collect()
    centres = np.array([[*r.v, *[0.0] * (width - len(r.v))] for r in first]).reshape(-1, width)
    shared = spark.sparkContext.broadcast(centres)

    def reach(batches):
        for batch in batches:
            if batch.num_rows:
                at = batch.column("stretch").to_numpy()
                apart = np.sqrt(((matrix(batch.column("v"), width) - shared.value[at]) ** 2).sum(1))
                yield pa.RecordBatch.from_arrays([batch.column("stretch"), pa.array(apart)], ["stretch", "radius"])

    radii = {r.stretch: r.radius for r in line.select("stretch", "v").mapInArrow(reach, "stretch long, radius double")
             .groupBy("stretch").agg(F.max("radius").alias("radius")).collect()}
    stretches = spark.sparkContext.broadcast((centres, np.array([radii[i] for i in range(len(centres))])))
    query_blocks = -(-queries.count() // QUERY_ROWS) or 1
    asked = queries.join(bounds, "vec_id", "left").mapInArrow(_wanted_stretches(width, stretches, query_blocks), _ROW)
    searched = line.select("stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("block"),
                           F.lit(True).alias("guest"), "vec_id", "v")
    full = by_block(asked.unionByName(searched), "stretch").mapInArrow(_nearest(width, k + 1), result)

    # Put the copies of each vector back, then rank.
    found = close.unionByName(full).distinct().join(unique.select("vec_id", "ids"), "vec_id")
    named = found.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("query_id <> vec_id")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return named.distinct().withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
