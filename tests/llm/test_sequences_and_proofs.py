"""Packing, dataset manifest and prefix trie against plain Python versions, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plateline.llm import manifest, packing, prefix_trie


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# Packing

@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


TEXTS = [None, "", " \n ", "One two", "One two", "it's |a| bar|s 12.5%  \t\x1cx y", "<|endoftext|> a<|startoftext|>b", "ΟΔΟΣ é é ́",
         "word " * 9000, "x" * 5000, "&&& ... ,.", "a\r\nb\rc"]


def test_pieces_hold_the_tokenizers_ids(spark, definition):
    docs = spark.createDataFrame([(i, t, i, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, "kept")], "doc_id long, text string, length int, extra string")
    tokenizer = Tokenizer.from_str(definition)
    rows = packing.token_pieces(docs, definition).collect()
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in mine] == list(range(0, len(ids), 4096)) and {r.extra for r in mine} == {"kept"}
        assert all(r.length * 4 == len(r.ids) for r in mine)
        assert np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist() == ids
    assert len(packing.token_pieces(docs.limit(0), definition).collect()) == 0


def _slow_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_takes_the_tightest_sequence(capacity):
    lengths = np.random.default_rng(capacity).integers(0, capacity + 1, 400)
    sequence, offset = packing.best_fit(lengths, capacity)
    used = np.bincount(sequence, lengths)
    assert sorted((capacity - used).tolist()) == _slow_best_fit(lengths.tolist(), capacity)
    for s in range(len(used)):
        at = sorted(zip(offset[sequence == s], lengths[sequence == s]))
        assert all(a + n == b for (a, n), (b, _) in zip(at, at[1:])) and at[0][0] == 0


def test_packed_sequences_keep_every_token(spark, definition):
    docs = spark.createDataFrame([(i % 90, "some words " * (i % 37), None) for i in range(300)] + [(7, "word " * 9000, "x")], "doc_id long, text string, offset string")
    pieces = packing.token_pieces(docs, definition).withColumn("row", F.monotonically_increasing_id()).cache()
    placed = packing.place_pieces(pieces.drop("ids"), group_pieces=100)
    rows = packing.sequences(placed.join(pieces.select("row", "ids"), "row")).collect()
    total = pieces.agg(F.sum("length")).first()[0]
    assert sum(r.length for r in rows) == total and all(len(r.ids) == 4 * r.length <= 4 * 4096 for r in rows)
    assert Counter(np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()) == Counter(np.frombuffer(b"".join(r.ids for r in pieces.collect()), "<u4").tolist())
    assert placed.select("sequence_id").distinct().count() == len(rows) <= total // 4096 + 4
    digest = {(r.doc_id, r.piece): r for r in packing.packing_digest(docs.filter("doc_id = 7 and offset = 'x'"), definition).collect()}
    assert digest[7, 0].ids_crc32 == zlib.crc32(next(r.ids for r in pieces.collect() if r.length == 4096 and r.piece == 0))
    assert packing.packing_digest(docs.limit(0), definition).count() == 0


# Manifest

def _slow_manifest(docs):
    """Proofs by building whole trees in memory, from (doc_id, source, lang, n_chars, text, found)."""
    def leaf(*fields):
        return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])

    def build(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([_hash(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
        return levels

    sources = defaultdict(list)
    for d, source, lang, n, text, found in docs:
        sources[source].append(((d is not None, d or 0), leaf(d, source, lang, n, text), leaf(d, source, lang, n, found)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: build([x[1] for x in sorted(sources[s])]) for s in names}
    top = build([trees[s][-1][0] for s in names])
    rows = []
    for j, s in enumerate(names):
        for i, ((known, d), stored, folded) in enumerate(sorted(sources[s])):
            proof = ""
            for levels, at in ((trees[s], i), (top, j)):
                for level in levels[:-1]:
                    run = level[at // 16 * 16: at // 16 * 16 + 16]
                    before, after = "".join(run[:at % 16]), "".join(run[at % 16 + 1:])
                    proof, folded, at = proof + before + after, _hash(before, folded, after), at // 16
            rows.append((d if known else None, stored, trees[s][-1][0], top[-1][0], _hash(proof), folded, folded == top[-1][0]))
    return rows


@pytest.mark.parametrize("sources", [1, 2, 20])
def test_manifest_equals_whole_trees(spark, sources):
    names = [None, "", "a", "B", "é", "-", "="] + [f"s{i}" for i in range(20)]
    docs = [(i, names[0 if i % 3 else i % sources], [None, "en"][i % 2], i if i % 5 else None, [None, "", "Text é"][i % 3], ["x", "", "Text é"][i % 3])
            for i in range(700)]
    docs += [docs[5], (None, names[0], None, None, None, None), (-3, "alone" if sources > 1 else None, None, 1, "t", "T")]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, lang string, n_chars long, text string, found string, size int").repartition(5)
    found = [tuple(r) for r in manifest.manifest_digest(df, "found").collect()]
    assert Counter(found) == Counter(_slow_manifest(docs)) and {r[-1] for r in found} == {True, False}


def test_manifest_of_one_document_and_of_none(spark):
    df = spark.createDataFrame([(1, None, None, None, "t")], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.manifest_digest(df).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == _hash("1:1---1:t") and row.proof_sha256 == _hash("") and row.verified
    assert manifest.manifest_digest(df.limit(0)).count() == 0


# Prefix trie

def _slow_trie(chats):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(chats, key=lambda x: x[0]):
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
        ends[tuple(turns)].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, m in members.items():
        for k in range(len(p) + 1):
            leaves[p[:k]] += children[p] == 0
            saved[p[:k]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return Counter((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], _hash(",".join(map(str, ends[p])))) for p, m in members.items())


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_CHATS", shard)
    rng = np.random.default_rng(3)
    # Made-up turns: few words, so that many conversations share their beginning.
    chats = [(int(i), [("user" if k % 2 == 0 else "assistant", ["ja", "né", "", "oh"][rng.integers(4)]) for k in range(rng.integers(0, 7))]) for i in rng.permutation(300)]
    chats += [(1000 + i, chats[0][1] + [("user", "same")] * 40) for i in range(50)]
    odd = [(5000, None), (5001, [(None, None)]), (5002, [("", "")]), (None, [("user", "x")])]
    df = spark.createDataFrame([(*c, "x") for c in chats + odd], "conv_id long, turns array<struct<role:string,text:string>>, node string").repartition(4)
    found = prefix_trie.trie_digest(df).collect()
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert Counter(tuple(r[c] for c in columns) for r in found) == _slow_trie(chats + [(5000, []), (5001, [("", "")]), (5002, [("", "")])])


def test_trie_without_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>")
    assert prefix_trie.trie_digest(df).count() == 0
