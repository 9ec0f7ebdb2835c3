"""Drop lines that many documents share, keeping each in one document.

Two Bloom filters hold the hashes of lines seen in one document and in two or more. Most lines of a
corpus occur once, so only the few that the second filter suspects are shuffled, to count their
documents exactly and to choose the one that keeps the line.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plateline.llm.membership import may_be_in
from plateline.llm.scratch import Scratch

FILTER_BITS = 28  # 32 MB for each filter; fuller filters only suspect more lines
COMMON_LINES = 1 << 19  # at 24 bytes each, 12 MB for every task
BLOCK_BITS = 20
FLUSH_KEYS = 2_000_000
_BLOCK = 1 << BLOCK_BITS


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: white space at the ends and the case of A-Z don't count."""
    return line.strip(b" \t\n\r\x0b\x0c").lower()


def _keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """For every line the digest of its key, or None where the key is too short to count."""
    keys = [line_key(x) for x in (text or b"").split(b"\n")]
    return [hashlib.blake2b(k, digest_size=16).digest()
            if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars)
            else None for k in keys]


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """Two filter positions for each digest."""
    return (np.frombuffer(b"".join(digests), np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _mark(min_chars: int, bits: int):
    """Filter positions that a task's documents hit once and more than once, by filter block."""
    def flush(digests):
        at, times = np.unique(_positions(digests, bits), return_counts=True)
        blocks = at >> BLOCK_BITS
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        for lo, hi in zip(cuts, [*cuts[1:], len(at)]):
            inside, again = (at[lo:hi] & (_BLOCK - 1)).astype(np.uint32), times[lo:hi] > 1
            yield int(blocks[lo]), inside[~again].tobytes(), inside[again].tobytes()

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                          ["block", "once", "twice"])

    def run(batches):
        held: list[bytes] = []
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held += {k for k in _keys(text, min_chars) if k}
                if len(held) >= FLUSH_KEYS:
                    yield batch_of(list(flush(held)))
                    held = []
        if held:
            yield batch_of(list(flush(held)))
    return run


def _merge(batches):
    """The second filter's bits, block by block: positions hit at least twice over all tasks."""
    block, once, twice = None, None, None

    def done():
        packed = zlib.compress(np.packbits(twice).tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([packed], pa.binary())], ["block", "bits"])

    for batch in batches:
        for b, seen, again in zip(*(batch.column(c).to_pylist() for c in ("block", "once", "twice"))):
            if b != block:
                if block is not None and twice.any():
                    yield done()
                block, once, twice = b, np.zeros(_BLOCK, bool), np.zeros(_BLOCK, bool)
            seen, again = np.frombuffer(seen, np.uint32), np.frombuffer(again, np.uint32)
            twice[seen[once[seen]]] = True
            once[seen] = True
            twice[again] = once[again] = True
    if block is not None and twice.any():
        yield done()


def _suspects(twice, min_chars: int, bits: int):
    """(key, doc_id) of every line whose two positions both lie in the second filter."""
    def run(batches):
        packed = np.zeros((-(-(1 << bits) // _BLOCK), _BLOCK // 8), np.uint8)
        for b, x in twice.value:
            packed[b] = np.frombuffer(zlib.decompress(x), np.uint8)
        packed = packed.reshape(-1)
        for batch in batches:
            keys, owners = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = {k for k in _keys(text, min_chars) if k}
                keys += own
                owners += [row] * len(own)
            if not keys:
                continue
            at = _positions(keys, bits)
            hit = (packed[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
            kept = np.flatnonzero(hit.reshape(-1, 2).all(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([keys[i] for i in kept], pa.binary()), batch.column("doc_id").take(pa.array([owners[i] for i in kept], pa.int64()))],
                ["key", "doc_id"])
    return run


def _frequent_enough(sizes: dict[int, int], most: int) -> int:
    """The smallest power of two (or 0 for all lines) such that at most `most` lines are in that many documents.

    `sizes` gives the number of lines by the bit length of their number of documents.
    """
    held = 0
    for size in sorted(sizes, reverse=True):
        held += sizes[size]
        if held > most:
            return 1 << size
    return 0


def _rewrite(common, min_chars: int):
    """Texts without the lines in `_drop` and without common lines that another document keeps."""
    def run(batches):
        digests, keepers = common.value
        for batch in batches:
            kept, lines, dropped = [], [], []
            for text, owner, drop in zip(*(batch.column(c).to_pylist() for c in ("text", "_owner", "_drop"))):
                parts = (text or b"").split(b"\n")
                lines.append(len(parts))
                keys = _keys(text, min_chars)
                gone = set(drop or ())
                own = list({k for k in keys if k})
                if own and len(digests):
                    sought = np.array(own, "S16")
                    at = np.minimum(np.searchsorted(digests, sought), len(digests) - 1)
                    gone |= {own[i] for i in np.flatnonzero(digests[at] == sought) if owner is None or keepers[at[i]] != owner}
                if gone:
                    parts = [p for p, k in zip(parts, keys) if k not in gone]
                    text = b"\n".join(parts)
                dropped.append(lines[-1] - len(parts))
                kept.append(text)
            out = {c: batch.column(c) for c in batch.schema.names if c not in ("text", "_owner", "_drop")}
            yield pa.RecordBatch.from_pydict(
                out | {"text": pa.array(kept, pa.binary()), "n_lines": pa.array(lines, pa.int64()),
                       "n_dropped": pa.array(dropped, pa.int64())})
    return run


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = FILTER_BITS,
                      common_lines: int = COMMON_LINES) -> DataFrame:
    """Remove lines found in at least `min_docs` documents from all of them but the one with the largest doc_id.

    Texts are split at line feeds. Lines are equal if they agree without white space at their ends and
    in lower case (A-Z); shorter ones than `min_chars` code points always stay. Every row of `docs`
    comes back with its columns, the remaining text, and n_lines (before) and n_dropped added; a null
    text stays null and counts as one empty line. Rows that share a doc_id are one document; rows
    without one are together one document with the smallest id.

    The commonest shared lines, up to `common_lines`, are looked up where the texts are. Only documents
    that may lose a rarer one are shuffled to the list of their lines, so no frequent line gathers in a task.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shared-lines")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    marks = texts.select("text").mapInArrow(_mark(min_chars, filter_bits), "block long, once binary, twice binary")
    merged = marks.repartition("block").sortWithinPartitions("block").mapInArrow(_merge, "block long, bits binary")
    twice = spark.sparkContext.broadcast([(r.block, bytes(r.bits)) for r in merged.collect()])

    suspects = scratch.save(texts.mapInArrow(_suspects(twice, min_chars, filter_bits), "key binary, doc_id long"), "suspects")
    # As another document always has a larger id, the one without an id keeps no shared line.
    shared = scratch.save(suspects.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                          .filter((F.col("n") >= min_docs) & (F.col("n") > 1)), "shared")
    sizes = {r.size: r.lines for r in shared.groupBy(F.length(F.bin("n")).alias("size")).agg(F.count("*").alias("lines")).collect()}
    frequent = _frequent_enough(sizes, common_lines)
    found = shared.filter(F.col("n") >= frequent).select("key", "keeper").toArrow()
    digests = np.array(found["key"].to_pylist(), "S16")  # all have 16 bytes, so padding cannot make two of them equal
    order = digests.argsort()
    common = spark.sparkContext.broadcast((digests[order], found["keeper"].to_numpy()[order]))

    owner = F.col("doc_id").cast("long")
    columns = [F.col("text").cast("binary").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns
               if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*columns, owner.alias("_owner"))
    none = F.lit(None).cast("array<binary>").alias("_drop")
    if frequent:
        lost = (suspects.join(shared.filter(F.col("n") < frequent), "key").filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
                .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("key").alias("_drop")))
        lost = scratch.save(lost, "lost")
        marked = marked.withColumn("_may_lose", may_be_in(lost, "_doc")(F.col("_owner")))
        joined = marked.filter("_may_lose").join(lost, F.col("_owner").eqNullSafe(F.col("_doc")), "left").drop("_doc", "_may_lose")
        marked = joined.unionByName(marked.filter("NOT _may_lose").drop("_may_lose").select("*", none))
    else:
        marked = marked.select("*", none)
    names = [c for c in marked.columns if c not in ("text", "_owner", "_drop")]
    schema = ", ".join([f"`{c}` {marked.schema[c].dataType.simpleString()}" for c in names]
                       + ["text binary", "n_lines long", "n_dropped long"])
    done = marked.mapInArrow(_rewrite(common, min_chars), schema)
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return done.select(*[F.col("text").cast("string").alias("text") if c == "text" else F.col(f"`{c}`") for c in own],
                       "n_lines", "n_dropped")


def shared_line_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of lines, of dropped lines, and a digest of the remaining text."""
    cleaned = drop_shared_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
