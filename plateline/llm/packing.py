"""Pack tokenised documents into sequences of fixed capacity, leaving as little room unused as possible.

Documents become pieces: whole, or cut into full sequences where they exceed the capacity. Pieces are dealt
at random into groups of bounded size, and each group is packed best-fit decreasing: longest piece first,
always into the open sequence with the least room that still takes it.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from plateline.llm.bpe import _groups, _Spans, _sums
from plateline.llm.scratch import Scratch

CAPACITY = 4096
#: Pieces packed together in one task. Each group leaves about one sequence partly empty.
GROUP_PIECES = 65_536
BATCH_CHARS = 1_000_000
#: Characters of all words that an encoder remembers, about 1.5 million words.
KNOWN_CHARS = 15_000_000
BAR = "|"


class WordEncoder:
    """Encodes texts word by word, and remembers the words it has met.

    Only for tokenizers that drop white space and never join what it separates. New words are encoded as one
    text, with a bar between them that marks their borders in the ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.bar = self._ids(BAR)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.chars = _Spans(), 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _learn(self, new: list[str]) -> None:
        alone = new if len(self.bar) != 1 else [w for w in new if BAR in w]
        found = [self._ids(w) for w in alone]
        self.ids.add(np.concatenate([*found, self.bar[:0]]), np.array([len(i) for i in found], np.int64))
        joined = [] if len(self.bar) != 1 else [w for w in new if BAR not in w]
        if joined:
            ids = self._ids(f" {BAR} ".join([*joined, ""]))
            bars = np.flatnonzero(ids == self.bar[0])
            self.ids.add(np.delete(ids, bars), np.diff(bars, prepend=-1) - 1)
        self.words.update(zip(alone + joined, range(len(self.words), len(self.words) + len(new))))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each text has."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        new = set().union(*parts).difference(self.words)
        if self.chars > KNOWN_CHARS:
            self._forget()
            new = set().union(*parts)
        if new:
            self._learn(list(new))
            self.chars += sum(map(len, new))
        which = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        ids, lengths = self.ids.take(which)
        return ids, _sums(lengths, counts)


#: Encoders of this Python process by definition: a worker that runs several tasks keeps its words.
_ENCODERS: dict[str, WordEncoder] = {}


def _cut(definition: str, end_id: int, capacity: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _ENCODERS.get(definition) or _ENCODERS.setdefault(definition, WordEncoder(definition))
        for batch in batches:
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            for lo, hi in _groups([len(t) for t in texts], BATCH_CHARS):
                ids, counts = encoder.encode(texts[lo:hi])
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                n_pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(hi - lo), n_pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                length = np.minimum(capacity, counts[doc] - piece * capacity)
                ends = np.append(0, np.cumsum(length)) * 4
                rows = batch.slice(lo, hi - lo).take(pa.array(doc))
                cells = {c: rows.column(c) for c in rows.schema.names if c != "_text"}
                yield pa.RecordBatch.from_pydict(cells | {
                    "piece": pa.array(piece, pa.int32()), "start": piece * capacity, "length": length,
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())})
    return run


def token_pieces(docs: DataFrame, definition: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The texts of `docs` in tokens, each followed by `end_id`, in pieces of at most `capacity` tokens.

    One row for each piece, with the other columns of its document and `piece` (from 0), `start` (tokens
    before it), `length` and `ids` (unsigned 32-bit, little-endian). `definition` is the JSON text of a
    tokenizer that drops white space. Null and empty texts have one piece, the end. Columns of `docs` with
    these names are replaced; repeated rows stay repeated.
    """
    Scratch(docs.sparkSession, "pieces")
    made = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
    kept = [f for f in docs.schema if f.name not in ("text", "_text", *made)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{c} {kind}" for c, kind in made.items()])
    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col("text").alias("_text")).mapInArrow(_cut(definition, end_id, capacity), schema)


class OpenSequences:
    """Sequences by the room they have left, counted in a segment tree over all possible rooms."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least `need`, as (room, sequence)."""
        count, node = self.count, need + self.leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.at[room].pop()


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed best-fit decreasing; no length may exceed `capacity`."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, n = OpenSequences(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        room, number = opened.take_tightest(length) or (capacity, n)
        n += number == n
        sequence[i], offset[i] = number, capacity - room
        opened.add(room - length, number)
    return sequence, offset


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: where each goes, by its column `length`.

    Sequences are filled from 0 without gaps. Any other columns are carried through the packing tasks, so
    leave the ids behind and join them later. Null lengths count as 0.
    """
    scratch = Scratch(pieces.sparkSession, "packing")
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = scratch.save(pieces.select(*[F.col(f"`{c}`") for c in kept], F.monotonically_increasing_id().alias("_row")), "pieces")
    groups = -(-stored.count() // group_pieces) or 1

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        number, offset = best_fit(rows["length"].fillna(0).to_numpy(np.int64), capacity)
        return rows.drop(columns=["_row", "_group"]).assign(sequence_id=number * groups + key[0], offset=offset)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema if f.name != "_row"] + ["sequence_id bigint", "offset bigint"])
    return stored.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy("_group").applyInPandas(pack, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: `sequence_id`, `length` and `ids`, from placed pieces that have their ids."""
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"))


def packing_digest(docs: DataFrame, definition: str) -> DataFrame:
    """Per piece of each document where it is packed, with a checksum of its ids."""
    pieces = token_pieces(docs.select("doc_id", "text"), definition)
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
