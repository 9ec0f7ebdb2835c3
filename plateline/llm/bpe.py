"""Byte-level BPE encoding and decoding of whole texts, as recursive and aggregate queries in each task.

Every task opens a DuckDB database with the merge table. Words of a text that the task has not met yet
become token-position rows; a recursive query joins neighbouring rows with the merge table and contracts
each word's leftmost pair of lowest rank until no pair is left. Decoding joins ids with the vocabulary
and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import re

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from plateline.llm.scratch import Scratch

#: Split pattern of the byte-level vocabularies: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_CHARS = 1_000_000
QUERY_WORDS = 20_000
KNOWN_WORDS = 400_000
LONG_WORD = 512

#: A row's place is its word's number times 2^20, plus the position of its first byte. Ids are below 2^17.
ENCODE_SQL = """
WITH RECURSIVE state(place, id, live) AS (
  SELECT place, id, true FROM start
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT place, id, after & 131071 AS next_id, after >> 17 AS next_place
     FROM (SELECT place, id, lead((place << 17) | id) OVER (ORDER BY place) AS after FROM state WHERE live)),
   best AS MATERIALIZED (
     SELECT place >> 20 AS word,
            min((rank << 40) | ((place & 1048575) << 20) | (next_place & 1048575)) AS pair
     FROM pairs JOIN merges ON l = id AND r = next_id WHERE place >> 20 = next_place >> 20 GROUP BY 1)
   SELECT place, CASE WHEN place & 1048575 = (pair >> 20) & 1048575 THEN pair >> 40 ELSE id END, pair IS NOT NULL
   FROM pairs LEFT JOIN best ON place >> 20 = word
   WHERE pair IS NULL OR place & 1048575 <> pair & 1048575))
SELECT place >> 20 AS word, id FROM state WHERE NOT live ORDER BY place
"""

#: For long words: contracts all occurrences of the pair at once, from the left, unless the new token
#: could start a merge of lower rank (`single`).
ENCODE_LONG_SQL = """
WITH RECURSIVE state(word, pos, id, live) AS (
  SELECT word, pos, id, true FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, id, lead(id) OVER w AS next_id, row_number() OVER w AS i
     FROM state WHERE live WINDOW w AS (PARTITION BY word ORDER BY pos)),
   ranked AS (
     SELECT p.*, rank, single, min(rank) OVER (PARTITION BY word) AS best
     FROM pairs p LEFT JOIN merges ON l = id AND r = next_id),
   hits AS (
     SELECT *, coalesce(rank = best, false) AS hit,
            i - row_number() OVER (PARTITION BY word, coalesce(rank = best, false) ORDER BY pos) AS run FROM ranked),
   chosen AS (
     SELECT *, hit AND CASE WHEN single THEN i = min(CASE WHEN hit THEN i END) OVER (PARTITION BY word)
                       ELSE (i - min(i) OVER (PARTITION BY word, hit, run)) % 2 = 0 END AS taken FROM hits),
   merged AS (SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone FROM chosen)
   SELECT word, pos, CASE WHEN taken THEN rank ELSE id END, best IS NOT NULL FROM merged WHERE NOT gone))
SELECT word, id FROM state WHERE NOT live ORDER BY word, pos
"""

#: Pieces are text with one character for each byte.
DECODE_SQL = """
SELECT doc, string_agg(piece, '' ORDER BY pos) FROM tokens JOIN vocabulary USING (id) GROUP BY doc
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class _Spans:
    """Token ids of numbered strings, end to end in one array."""

    def __init__(self):
        self.ids, self.start, self.length = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, length: np.ndarray) -> None:
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the strings `which`, end to end, and how many each has."""
        length = self.length[which]
        shift = self.start[which] - (np.cumsum(length) - length)
        return self.ids[np.repeat(shift, length) + np.arange(length.sum())], length


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of `counts` values."""
    ends = np.cumsum(counts)
    total = np.append(0, np.cumsum(values))
    return total[ends] - total[ends - counts]


class Encoder:
    """Encodes texts with one vocabulary and remembers the words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        self.split = regex.compile(SPLIT_PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "preserve_insertion_order": False})
        merges = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        left, right, rank = np.array(merges, np.int64).reshape(-1, 3).T
        least = np.full(max(ranks.values(), default=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, np.append(left, right), np.append(rank, rank))
        self.db.register("given", pa.table({"l": left, "r": right, "rank": rank, "single": least[rank] <= rank}))
        self.db.execute("CREATE TABLE merges AS SELECT * FROM given")
        self.forget()

    def forget(self) -> None:
        self.words, self.word_ids = {}, _Spans()
        self.chunks, self.chunk_ids = ({}, {}), _Spans()

    def _learn_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words, end to end, and how many each has."""
        known = np.array([self.ranks.get(w, -1) for w in words], np.int64)
        size = np.array([len(w) for w in words], np.int64)
        found = [(np.flatnonzero(known >= 0), known[known >= 0])]
        for chosen, sql in ((known < 0) & (size <= LONG_WORD), ENCODE_SQL), ((known < 0) & (size > LONG_WORD), ENCODE_LONG_SQL):
            chosen = np.flatnonzero(chosen)
            for at in range(0, len(chosen), QUERY_WORDS):
                which = chosen[at: at + QUERY_WORDS]
                word = np.repeat(which, size[which])
                pos = np.arange(len(word)) - np.repeat(np.cumsum(size[which]) - size[which], size[which])
                ids = self.bytes[np.frombuffer(b"".join([words[i] for i in which]), np.uint8)]
                self.db.register("start", pa.table({"word": word, "pos": pos, "place": (word << 20) | pos, "id": ids}))
                rows = self.db.execute(sql).fetchnumpy()
                found.append((np.asarray(rows["word"]), np.asarray(rows["id"])))
        word, ids = (np.concatenate(x) for x in zip(*found))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _learn_chunks(self, new: list[str]) -> None:
        pieces = [self.split.findall(c) for c in new]
        fresh = list(dict.fromkeys(w for p in pieces for w in p if w not in self.words))
        if fresh:
            self.word_ids.add(*self._learn_words([w.encode() for w in fresh]))
            self.words.update(zip(fresh, range(len(self.words), len(self.words) + len(fresh))))
        which = np.fromiter((self.words[w] for p in pieces for w in p), np.int64)
        ids, lengths = self.word_ids.take(which)
        self.chunk_ids.add(ids, _sums(lengths, np.array([len(p) for p in pieces], np.int64)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each text has."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        # Matches never reach over a space between two other characters, so those parts can be looked up whole.
        plain, spaced = self.chunks
        parts = []
        for text in texts:
            if re.search(r" (?:\s|$)", text):
                parts.append((self.split.findall(text), []))
            else:
                first, *rest = text.split(" ")
                parts.append(([first], rest))
        new_plain = list(set().union(*[a for a, _ in parts]).difference(plain))
        new_spaced = list(set().union(*[b for _, b in parts]).difference(spaced))
        if new_plain or new_spaced:
            at = len(self.chunk_ids.start)
            self._learn_chunks(new_plain + [" " + c for c in new_spaced])
            plain.update(zip(new_plain, range(at, at + len(new_plain))))
            spaced.update(zip(new_spaced, range(at + len(new_plain), at + len(new_plain) + len(new_spaced))))
        which = [i for a, b in parts for i in (*map(plain.__getitem__, a), *map(spaced.__getitem__, b))]
        ids, lengths = self.chunk_ids.take(np.array(which, np.int64))
        return ids, _sums(lengths, np.array([len(a) + len(b) for a, b in parts], np.int64))


def _groups(sizes, limit: int):
    start = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= limit:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def _replaced(batch: pa.RecordBatch, lo: int, hi: int, source: str, name: str, values: pa.Array) -> pa.RecordBatch:
    part = batch.slice(lo, hi - lo)
    out = {c: part.column(c) for c in part.schema.names if c != source}
    return pa.RecordBatch.from_pydict(out | {name: values})


def _encode(ranks: Broadcast):
    def run(batches):
        encoder = Encoder(ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            for lo, hi in _groups([len(t) for t in texts], GROUP_CHARS):
                ids, counts = encoder.encode(texts[lo:hi])
                offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield _replaced(batch, lo, hi, "_text", "ids", pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)))
    return run


def _decode(ranks: Broadcast):
    def run(batches):
        db = duckdb.connect(config={"threads": 1, "preserve_insertion_order": False})
        db.register("given", pa.table({"id": pa.array(list(ranks.value.values()), pa.int32()),
                                       "piece": [t.decode("latin-1") for t in ranks.value]}))
        db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        for batch in batches:
            lists = batch.column("_ids")
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids, ends = lists.flatten(), np.append(0, np.cumsum(counts))
            for lo, hi in _groups(counts, GROUP_CHARS // 4):
                doc = np.repeat(np.arange(hi - lo), counts[lo:hi])
                part = ids.slice(ends[lo], ends[hi] - ends[lo])
                db.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(doc)), "id": part}))
                rows = db.execute(DECODE_SQL).fetchall()
                texts = [b""] * (hi - lo)
                for i, text in rows:
                    texts[i] = text.encode("latin-1")
                yield _replaced(batch, lo, hi, "_ids", "decoded", pa.array(texts, pa.binary()))
    return run


def _encode_and_decode(ranks: Broadcast):
    """Both steps in one Python process: the ids need not leave it in between."""
    encode, decode = _encode(ranks), _decode(ranks)

    def run(batches):
        return decode(pa.RecordBatch.from_pydict({c: b.column(c) for c in b.schema.names} | {"_ids": b.column("ids")}) for b in encode(batches))
    return run


def _with_columns(df: DataFrame, function, given: str, kept: str, **made: str) -> DataFrame:
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in made], F.col(given).alias(kept))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != kept] + [f"{c} {kind}" for c, kind in made.items()])
    return rows.mapInArrow(function, schema)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`docs` with a column `ids` (array of int): the whole text in tokens; null and empty texts have none.

    Each match of the split pattern is encoded separately, without special tokens. Other columns and
    repeated rows stay as they are; a column already named `ids` is replaced.
    """
    Scratch(docs.sparkSession, "bpe")
    return _with_columns(docs, _encode(docs.sparkSession.sparkContext.broadcast(ranks)), "text", "_text", ids="array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`encoded` with a column `decoded` (binary): the bytes that `ids` stand for; null ids give no bytes."""
    return _with_columns(encoded, _decode(encoded.sparkSession.sparkContext.broadcast(ranks)), "ids", "_ids", decoded="binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`docs` with `ids` as from `encode_texts` and `decoded` as from `decode_ids`, in one pass."""
    Scratch(docs.sparkSession, "bpe")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return _with_columns(docs, _encode_and_decode(shared), "text", "_text", ids="array<int>", decoded="binary")


def token_digest(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    decoded = round_trip(docs.select("doc_id", "text"), ranks).drop("text")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
