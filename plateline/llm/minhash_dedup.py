"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with HyperMinHash.

Each distinct shingle is hashed once; its first bits choose one of 64 buckets, and a bucket keeps only
the position of the leading one bit of its smallest hash and the ten bits that follow. Sixteen bands of
four such registers name candidates. Registers then estimate the similarity, corrected for registers
that agree by accident, and only documents with a likely partner have their full shingle sets compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plateline.llm.blocks import Forest, by_block, into_blocks, runs
from plateline.llm.components import connected_components
from plateline.llm.membership import may_be_in
from plateline.llm.scratch import Scratch
from plateline.llm.words import shingle_sets

BUCKET_BITS, MANTISSA_BITS, BANDS = 6, 10, 16
BUCKETS = 1 << BUCKET_BITS
EMPTY = np.uint16(0xFFFF)
BLOCK_ROWS = 4096


def registers(shingles: np.ndarray) -> np.ndarray:
    """64 registers of 16 bits from a sorted array of distinct 64-bit shingle hashes."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    first = np.searchsorted(shingles, edges)
    filled = first < np.append(first[1:], len(shingles))
    least = (shingles[first[filled]] << np.uint64(BUCKET_BITS)) >> np.uint64(12)
    fraction, exponent = np.frexp(least.astype(np.float64))
    out = np.full(BUCKETS, EMPTY)
    zeros = np.minimum(52 - exponent, 62)
    out[filled] = (zeros << MANTISSA_BITS) + ((fraction * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.int64)
    return out


def likely(mine: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which of `others` may reach `similarity` with `mine`: estimates within 5.5 standard errors count."""
    used = ((mine != EMPTY) | (others != EMPTY)).sum(1)
    same = ((mine == others) & (mine != EMPTY)).sum(1)
    accident = 0.72 / (1 << MANTISSA_BITS) * size * sizes / (size + sizes) ** 2.0
    estimate = (same / used - accident) / (1 - accident)
    return estimate >= similarity - 5.5 * np.sqrt(similarity * (1 - similarity) / used)


def _sketch(width: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(texts, width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(registers(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])
    return run


def _band_keys(batches):
    for batch in batches:
        regs = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint64).reshape(-1, BANDS)
        doc, band = np.nonzero(regs != np.uint64(2**64 - 1))
        key = (regs[doc, band] * np.uint64(0x9E3779B97F4A7C15)) ^ (band.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), batch.column("doc_id").take(pa.array(doc))], ["bucket", "doc_id"])


def _with_likely_partner(similarity: float):
    def run(batches):
        home_regs = home_sizes = home_ids = seen = None
        for new, guests, part in runs(batches, "bucket"):
            ids, sizes = part.column("doc_id").to_numpy(), part.column("n_shingles").to_numpy()
            regs = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint16).reshape(-1, BUCKETS)
            if new:
                home_regs, home_sizes, home_ids, seen = regs[:0], sizes[:0], ids[:0], np.zeros(0, bool)
            if not guests:
                home_regs, home_sizes = np.concatenate([home_regs, regs]), np.concatenate([home_sizes, sizes])
                home_ids, seen = np.concatenate([home_ids, ids]), np.append(seen, np.zeros(len(ids), bool))
            found, before = set(), seen.copy()
            for doc, reg, size in zip(ids, regs, sizes):
                close = likely(reg, size, home_regs, home_sizes, similarity) & (home_ids != doc)
                if close.any():
                    found.add(doc)
                    seen |= close
            found |= set(home_ids[seen & ~before])
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("bucket")[0].as_py()] * len(found), pa.int64()),
                     pa.array(sorted(found), pa.int64())], ["bucket", "doc_id"])
    return run


def _links(width: int, percent: int):
    """Exact comparison: an index of the home documents' shingles gives all intersection sizes of a document at once."""
    def run(batches):
        sets, forest = [], Forest()
        for new, guests, part in runs(batches, "bucket", 256):
            ids = part.column("doc_id").to_numpy()
            own = list(shingle_sets(part.column("text").to_pylist(), width))
            if new:
                sets, home_ids, forest = [], ids[:0], Forest()
            if not guests:
                sets, home_ids = sets + own, np.concatenate([home_ids, ids])
                lengths = np.array([len(s) for s in sets])
                shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), lengths)
                order = np.argsort(shingles, kind="stable")
                shingles, owner = shingles[order], owner[order]
            edges = []
            for doc, mine in zip(ids, own):
                lo, hi = np.searchsorted(shingles, mine), np.searchsorted(shingles, mine, side="right")
                spans = hi - lo
                at = np.repeat(lo - np.append(0, np.cumsum(spans)[:-1]), spans) + np.arange(spans.sum())
                common = np.bincount(owner[at], minlength=len(sets))
                linked = 100 * common >= percent * (lengths + len(mine) - common)
                edges += [(doc, other) for other in home_ids[linked] if other != doc and forest.join(int(doc), int(other))]
            if edges:
                a, b = zip(*edges)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least `percent` % of their union.

    `docs` needs doc_id (long) and text. Returns one row per input row: doc_id, n_shingles (distinct
    shingles of `width` words), component_id (smallest doc_id reachable over such links, itself
    included) and kept (doc_id = component_id). Texts shorter than a shingle are one shingle; null and
    blank texts have none and link with nothing. Rows that share a doc_id are one document with
    several texts. Rows without a doc_id are not compared: their component is null and they are kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    sketches = scratch.save(texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, digest binary, registers binary"),
                            "sketches")
    # Equal shingle sets are linked outright; one document stands for each set from here on.
    filled = sketches.filter("doc_id is not null and n_shingles > 0")
    sets = scratch.save(filled.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "sets")
    copies = filled.join(sets.select("digest", F.col("doc_id").alias("b")), "digest").select(F.col("doc_id").alias("a"), "b")

    banded = sets.select("doc_id", "registers").mapInArrow(_band_keys, "bucket long, doc_id long")
    # Bands that hold the same documents name the same pairs: one of them is enough.
    buckets = (banded.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                                            F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
               .filter("n > 1").groupBy("n", "x", "low", "high").agg(F.min("bucket").alias("bucket")))
    members = banded.join(buckets.select("bucket"), "bucket").join(sets.select("doc_id", "n_shingles", "registers"), "doc_id")
    likely_members = scratch.save(
        by_block(into_blocks(members, "bucket", "doc_id", BLOCK_ROWS), "bucket")
        .mapInArrow(_with_likely_partner(percent / 100), "bucket long, doc_id long").distinct(), "candidates")

    # A document's text travels once to each bucket where it has a likely partner.
    compared = likely_members.join(texts.filter(may_be_in(likely_members, "doc_id")(F.col("doc_id"))), "doc_id")
    links = (by_block(into_blocks(compared, "bucket", "doc_id", BLOCK_ROWS // 4), "bucket")
             .mapInArrow(_links(width, percent), "a long, b long"))
    groups = connected_components(copies.unionByName(links), scratch)
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
