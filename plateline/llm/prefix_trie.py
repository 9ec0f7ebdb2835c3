"""The trie of conversation prefixes: which conversations start with the same turns, and what sharing them saves.

Conversations are sorted by id and cut into shards of bounded size. A shard indexes every (position, turn)
by a bitmap of its conversations. Walking depth-first, the bitmap of a prefix is intersected with those of
the turns that follow it. Shards are then merged by a digest of the prefix, so a prefix that very many
conversations share costs one row for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from plateline.llm.scratch import Scratch

#: Conversations in a shard, and turns after which a shard takes no more of them.
SHARD_CHATS = 4096
SHARD_TURNS = 65_536
ROOT = bytes(16)

_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("chars", pa.int64()), ("n_convs", pa.int64()),
                   ("conv_id", pa.int64()), ("ends", pa.list_(pa.int64())), ("path", pa.list_(pa.binary()))])
_NODE_SQL = "node binary, parent binary, depth bigint, chars bigint, n_convs bigint, conv_id bigint, ends array<bigint>, path array<binary>"


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def shard_nodes(ids: list[int], chats: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """Every prefix in one shard, from ascending ids, digests of the turns and their lengths in characters."""
    postings: dict[tuple[int, bytes], int] = {}
    longer = [0] * (max(map(len, chats), default=0) + 1)
    for i, turns in enumerate(chats):
        for at, turn in enumerate(turns):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
            longer[at] |= 1 << i
    open_nodes = [((1 << len(ids)) - 1, 0, ROOT, None, 0)]
    path: list[bytes] = []
    while open_nodes:
        members, depth, node, parent, chars = open_nodes.pop()
        path[depth:] = [node]
        ended = members & ~longer[depth]
        first = (members & -members).bit_length() - 1
        yield (node, parent, depth, chars, members.bit_count(), ids[first], [ids[i] for i in _bits(ended)], path.copy() if ended else None)
        rest = members & ~ended
        while rest:
            i = (rest & -rest).bit_length() - 1
            turn = chats[i][depth]
            child = members & postings[depth, turn]
            open_nodes.append((child, depth + 1, hashlib.md5(node + turn).digest(), node, sizes[i][depth]))
            rest &= ~child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, chats, sizes, turns = [], [], [], 0

    def nodes() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in shard_nodes(ids, chats, sizes):
            rows.append(dict(zip(_NODE.names, row)))
            if len(rows) == 4096:
                yield pa.RecordBatch.from_pylist(rows, _NODE)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _NODE)

    for batch in batches:
        for conv_id, chat, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turns", "sizes"))):
            ids.append(conv_id)
            chats.append(chat)
            sizes.append(size)
            turns += len(chat)
            if len(ids) == SHARD_CHATS or turns >= SHARD_TURNS:
                yield from nodes()
                ids, chats, sizes, turns = [], [], [], 0
    if ids:
        yield from nodes()


def prefix_trie(chats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All distinct prefixes of `chats` (conv_id, turns: role and text in order), and where conversations end.

    The first table has a row for each node, from the root without turns: `node` (its digest), conv_id (the
    smallest member), depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves and
    saved_tokens: over the node and all below it, the characters of last turns that need no second copy.
    The second has rows of `node` and `ends`, ascending ids of conversations that have no further turn there;
    sorted by their first id, the rows of a node are one ascending list.

    Null turns, roles and texts are empty. A repeated conv_id counts once for each row, rows without one are
    left out, and no conversations give no nodes. A conversation must fit in a task's memory.
    """
    scratch = Scratch(chats.sparkSession, "trie")
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    digest = F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.length(role(t)), F.lit(":"), role(t), text(t)))))
    narrow = chats.filter("conv_id is not null").select(F.col("conv_id").cast("long"), digest.alias("turns"), F.transform(turns, lambda t: F.length(text(t))).alias("sizes"))
    local = scratch.save(narrow.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInArrow(_shards, _NODE_SQL), "local")
    nodes = scratch.save(local.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.first("path", ignorenulls=True).alias("path")), "nodes")

    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    # Nodes with the same smallest member lie on one path down to that conversation's end. The path's nodes
    # get the sums of what lies on it below them, so every path is sent up once, whatever branches off it.
    saved = F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    paths = counted.groupBy("conv_id").agg(F.max_by("path", F.when(F.col("path").isNotNull(), F.col("depth"))).alias("path"),
                                           F.max_by("n_children", "depth").alias("below"), F.array_sort(F.collect_list(saved)).alias("saved"))
    total = F.aggregate("saved", F.lit(0).cast("long"), lambda a, x: a + x["saved"])
    below = F.aggregate("saved", F.struct(total.alias("left"), F.array().cast("array<bigint>").alias("sums")), lambda a, x: F.struct(
        (a["left"] - x["saved"]).alias("left"), F.concat(a["sums"], F.array(a["left"])).alias("sums")), lambda a: a["sums"])
    place = F.greatest(F.col("at") - F.col("saved")[0]["depth"], F.lit(0)).cast("int")
    sums = (paths.withColumn("sums", below).select("*", F.posexplode("path").alias("at", "node"))
            .groupBy("node").agg(F.sum((F.col("below") == 0).cast("long")).alias("n_leaves"), F.sum(F.col("sums")[place]).alias("saved_tokens")))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = (counted.join(sums, "node").join(above, "parent", "left")
            .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return trie, local.filter(F.size("ends") > 0).select("node", "ends")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its rows of ids in order, which need not fit in memory together."""
    last, state = None, None
    for batch in batches:
        found: list[tuple[bytes, str]] = []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            text = ",".join(map(str, ends))
            if node == last:
                state.update(("," + text).encode())
                continue
            if state:
                found.append((last, state.hexdigest()))
            last, state = node, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in found], pa.binary()), "ends_sha256": pa.array([h for _, h in found], pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"node": [last], "ends_sha256": [state.hexdigest()]})


def trie_digest(chats: DataFrame) -> DataFrame:
    """The nodes of the prefix trie, each with a digest of the comma-joined ids of conversations that end there."""
    trie, ends = prefix_trie(chats)
    digests = (ends.repartition("node").sortWithinPartitions("node", F.col("ends")[0])
               .mapInArrow(_digests, "node binary, ends_sha256 string"))
    return (trie.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop("node"))
