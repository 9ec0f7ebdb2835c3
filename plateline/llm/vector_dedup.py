"""Near-duplicate embeddings: an exact range join in metric space.

Vectors on the unit sphere belong to the cell of their nearest pivot. Two linked vectors in different
cells lie within the link distance of the plane between their pivots, which follows from the triangle
inequality; only vectors that near to the border are copied to the other cell. Cells are then joined
independently, large ones in several blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plateline.llm.blocks import Forest, by_block, runs
from plateline.llm.components import connected_components
from plateline.llm.scratch import Scratch
from plateline.llm.vectors import matrix, unit, usable

CELL_ROWS = 4096
MAX_PIVOTS = 1024  # bounds what each task holds; further vectors make more blocks in a cell


def _homes(u: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nearness = u @ pivots.T
    return nearness, nearness.argmax(1)


def _route(pivots, blocks, width: int, distance: float):
    """Send each vector to its own cell and, among cells before it, to those whose border is near."""
    def run(batches):
        apart = np.sqrt(np.maximum(2 - 2 * pivots.value @ pivots.value.T, 0))
        in_cell = np.array([blocks.value.get(c, 1) for c in range(len(pivots.value))])
        for batch in batches:
            if not batch.num_rows:
                continue
            nearness, home = _homes(unit(matrix(batch.column("v"), width)), pivots.value)
            ids = batch.column("vec_id").to_numpy()
            own_block = ids % in_cell[home]
            gap = nearness[np.arange(len(ids)), home][:, None] - nearness
            visits = (gap <= distance * apart[home] + 1e-9) & (np.arange(len(apart)) < home[:, None])
            rows = [(np.arange(len(ids)), home, own_block, np.zeros(len(ids), bool))]
            for b in range(in_cell.max()):
                row = np.flatnonzero(own_block > b)
                rows.append((row, home[row], np.full(len(row), b), np.ones(len(row), bool)))
                row, cell = np.nonzero(visits & (in_cell > b))
                rows.append((row, cell, np.full(len(row), b), np.ones(len(row), bool)))
            for row, cell, block, guest in rows:
                for lo in range(0, len(row), 20_000):
                    part = slice(lo, lo + 20_000)
                    sent = batch.take(pa.array(row[part]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell[part], pa.int64()), pa.array(block[part], pa.int64()), pa.array(guest[part]),
                         *(sent.column(c) for c in ("vec_id", "n", "v"))], ["cell", "block", "guest", "vec_id", "n", "v"])
    return run


def _linked(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of `a` and `b` link: single precision decides clear cases, double precision the rest."""
    near = a.astype(np.float32) @ b.astype(np.float32).T
    linked = near >= cosine
    i, j = np.nonzero(np.abs(near - np.float32(cosine)) < 1e-4)
    linked[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    return linked


def _join(width: int, cosine: float):
    """For each vector the copies it links with in this block, and one linked vector per new connection."""
    def out(ids, links, other):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, links, other)], ["vec_id", "links", "other"])

    def run(batches):
        home = None
        for new, guests, part in runs(batches, "cell"):
            ids, copies = part.column("vec_id").to_numpy(), part.column("n").to_numpy()
            u = unit(matrix(part.column("v"), width))
            if new:
                if home is not None and links.any():
                    yield out(home[links > 0], links[links > 0], home[links > 0])
                home, weights, known, links, forest = ids[:0], copies[:0], u[:0], copies[:0].copy(), Forest()
                group = np.zeros(0, np.int64)
            if not guests:
                before = len(home)
                home, weights, known = np.append(home, ids), np.append(weights, copies), np.concatenate([known, u])
                links, group = np.append(links, np.zeros(len(ids), np.int64)), np.append(group, ids)
            linked = _linked(u, known, cosine)
            if not guests:  # each pair of home vectors once: with earlier slices, and above the diagonal of this one
                linked[:, before:] = np.tril(linked[:, before:], -1)
                links[before:] += linked @ weights
            links += copies @ linked
            edges = []
            for row in np.flatnonzero(linked.any(1)):
                met = np.unique(group[linked[row]])
                edges += [(ids[row], 0, m) for m in met if forest.join(int(ids[row]), int(m))]
                if len(met) > 1 or not guests:
                    everyone = np.append(met, ids[row]) if not guests else met
                    group[np.isin(group, everyone)] = everyone.min()
            if guests and linked.any():
                some = linked.any(1)
                yield out(ids[some], (linked @ weights)[some], ids[some])
            if edges:
                yield out(*zip(*edges))
        if home is not None and links.any():
            yield out(home[links > 0], links[links > 0], home[links > 0])
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link all pairs of `vectors` (vec_id, embedding) with at least this cosine, and group what links connect.

    Returns one row per input row: vec_id, n_links (other vectors it links with directly), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id). Vectors that are null, zero or hold
    null or non-finite numbers link with nothing; shorter vectors count as filled up with zeros. Rows
    without a vec_id link with nothing and are kept.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vector-duplicates")
    rows = scratch.save(usable(vectors).distinct(), "usable")
    # Exact copies link outright; the one with the smallest id is compared for all.
    unique = scratch.save(rows.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")), "unique")
    size = unique.agg(F.count("*"), F.max(F.size("v"))).first()
    width = size[1] or 1
    chosen = unique.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_PIVOTS, -(-size[0] // CELL_ROWS))).collect()
    pivots = unit(np.array([[*r.v, *[0.0] * (width - len(r.v))] for r in chosen]).reshape(-1, width))
    pivots = spark.sparkContext.broadcast(np.unique(pivots, axis=0))

    def homes(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(_homes(unit(matrix(batch.column("v"), width)), pivots.value)[1])], ["cell"])

    filled = unique.select("v").mapInArrow(homes, "cell long").groupBy("cell").count().collect()
    blocks = spark.sparkContext.broadcast({r.cell: -(-r["count"] // CELL_ROWS) for r in filled})
    routed = unique.mapInArrow(_route(pivots, blocks, width, float(np.sqrt(2 - 2 * cosine))),
                               "cell long, block long, guest boolean, vec_id long, n long, v array<double>")
    found = scratch.save(by_block(routed, "cell").mapInArrow(_join(width, cosine), "vec_id long, links long, other long"), "links")

    stand_in = rows.join(unique.select("v", F.col("vec_id").alias("first"), "n"), "v").select("vec_id", "first", "n")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), scratch)
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    known = (stand_in.join(counts, "first", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
             .groupBy("vec_id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                                    F.min(F.coalesce("component", "first")).alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).join(known, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
