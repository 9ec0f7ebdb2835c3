"""Document operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from plateline.llm import bpe, lattice_lm, line_dedup, minhash_dedup, mixing, pseudonyms, quality

SCHEMA = "doc_id long, text string, source string, _size int, block string"
COMMON = "This line stands in very many documents."


def _texts():
    rng = np.random.default_rng(1)
    vocabulary = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(5, 90))) for _ in range(40)]
    near = texts[0].split() * 3
    return texts + [" ".join(near), " ".join(near[:-1] + ["changed"]), " ".join(near), None, "", " \n ", "one", "One",
                    "two words", f"{COMMON}\nown", f"  {COMMON.upper()}\t\r\nx", f"{COMMON}\n{COMMON}", "é中 " * 30 + "w" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Ties, repeated rows, a missing id, and columns named like the operators' own."""
    rows = [(i, t, [None, "a", "b", "é"][i % 4], i, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[3], (None, COMMON, "a", 0, "x")], SCHEMA).cache()


def _words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for r in docs.filter("doc_id is not null").collect():
        w = _words(r.text)
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    found = minhash_dedup.near_duplicates(docs, 3, 85).collect()
    assert len(found) == docs.count() and len(set(group.values())) < len(group)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("filter_bits, common_lines", [(20, 0), (28, 1 << 19)])
def test_shared_lines_stay_in_the_last_document(docs, filter_bits, common_lines):
    found = line_dedup.drop_shared_lines(docs, filter_bits=filter_bits, common_lines=common_lines)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = found.collect()
    holders = [r.doc_id for r in docs.collect() if COMMON.lower() in (r.text or "").lower()]
    assert len(rows) == docs.count()
    for r in rows:
        gone = COMMON.lower() not in (r.text or "").lower() and r.doc_id in holders
        assert gone == (r.doc_id in holders and r.doc_id != max(i for i in holders if i is not None))
    assert next(r.n_dropped for r in rows if r.text == "own") == 1


@pytest.mark.parametrize("common_lines", [0, 4, 1 << 19])
def test_shared_lines_match_a_plain_count(spark, common_lines):
    rng = random.Random(5)
    lines = [f"Shared line of the footer, number {i}" for i in range(12)]
    rows = [(d if d % 17 else None, "\n".join(rng.choice([" ", ""]) + rng.choice([str.upper, str])(x)
                                              for x in rng.choices(lines, [40, 20, 9, 5, 3, 2, 1, 1, 1, 1, 1, 1], k=rng.randrange(4))
                                              + [f"only document {d} has this line"])) for d in range(80)] + [(5, lines[3]), (90, None), (91, "")]
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip().lower(), set()).add(-1 if doc is None else doc)
    expected = []
    for doc, text in rows:
        parts = (text or "").split("\n")
        kept = [x for x in parts if len(x.strip()) < 20 or len(owners := holders[x.strip().lower()]) < 3 or max(owners) == doc]
        expected.append((doc, text if text is None else "\n".join(kept), len(parts), len(parts) - len(kept)))
    found = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), common_lines=common_lines)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_mix_comes_near_its_targets(spark, docs):
    copies = mixing.mixture_report(docs).toPandas()
    assert len(copies) == docs.count() and (copies.taken <= 3 * copies["size"]).all()
    sized = docs.select("source", mixing.word_count(F.col("text")).alias("size"))
    for t in mixing.source_targets(sized).collect():
        longest = sized.filter(F.col("source").eqNullSafe(F.lit(t.source))).agg(F.max("size")).first()[0]
        taken = sum(c.size * c.copies for c in mixing.document_copies(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
                    .filter(F.col("source").eqNullSafe(F.lit(t.source))).collect())
        assert abs(taken - t.target) <= longest and t.target <= 3 * t.source_size
    again = mixing.mixture_report(docs.repartition(5)).toPandas()
    order = list(copies.columns)
    assert copies.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == copies.taken.sum()


def test_small_documents_make_up_for_a_long_one(spark):
    rows = [(s * 1000 + i, f"s{s}", 3000 if i == 0 else 5 + i % 20) for s in range(12) for i in range(400)]
    copies = mixing.document_copies(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    for r in copies.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 15


def test_tokens_equal_the_library_and_decode(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["  two  gaps ", "\n\n x", "a\u0085b\x1c c", "I'll", "ab" * 700, "🙂 テスト"]
    rows = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame([(900 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    for r in bpe.decode_ids(bpe.encode_texts(rows, ranks), ranks).collect():
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    one, two = (df.select("doc_id", "ids", "decoded") for df in (bpe.round_trip(rows, ranks), bpe.decode_ids(bpe.encode_texts(rows, ranks), ranks)))
    assert one.exceptAll(two).count() == 0 and one.count() == rows.count()


def test_lattice_adds_up_all_segmentations(docs):
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0} | {f"<0x{b:02X}>": -9.0 for b in range(256)}
    paths = [-1 - 1.5 - 2.5, -2 - 2.5, -1 - 3.0]
    assert lattice_lm.Lattice(pieces).log_probability("ab") == pytest.approx(np.log(np.exp(paths).sum()))
    assert lattice_lm.Lattice(pieces).log_probability("é") == pytest.approx(-1 - 18)
    counts = defaultdict(int)
    for r in docs.collect():
        for w in [*_words(r.text), None]:
            counts[w] += 1
    total, kinds = sum(counts.values()), len(counts)
    for r in lattice_lm.score_texts(docs, pieces, F.lit(True)).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        tokens = [*_words(r.text), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), len(tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens))
        assert np.isfinite(r.score) and r.score < 0


def test_rare_words_count_in_the_fit(docs, monkeypatch):
    pieces = {"▁": -1.0} | {a: -2.0 for a in "abcdefgh"} | {a + b: -5.0 for a in "abcdefgh" for b in "abcdefgh"}
    scores = []
    for share in (lattice_lm.FREQUENT_SHARE, 0.01):  # decides how words are looked up, not what they score
        monkeypatch.setattr(lattice_lm, "FREQUENT_SHARE", share)
        scores.append(sorted(r.score for r in lattice_lm.score_texts(docs, pieces).collect()))
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


@pytest.mark.parametrize("word", ["abba", "ab" * 2000])
def test_expected_pieces_cover_the_word(word):
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0}
    assert sum(len(p) * n for p, n in lattice_lm.Lattice(pieces).expected_pieces(word)) == pytest.approx(len(word) + 1)
    spelt = lattice_lm.Lattice(pieces).expected_pieces(word + "é")  # no piece holds its last character
    assert sum(len(p) * n for p, n in spelt) == pytest.approx(len(word) + 1)


def test_pair_weights_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    x, v = rng.normal(size=(3, 6)), rng.normal(size=(6, 4))
    model = {"bias": 0.5, "weights": rng.normal(size=6), "pairs": v}
    pairs = [sum(v[i] @ v[j] * row[i] * row[j] for i in range(6) for j in range(i)) for row in x]
    assert np.allclose(quality._margin(x, model)[0], 0.5 + x @ model["weights"] + pairs)


def test_quality_on_held_out_labels(spark, sf_dir):
    docs, labels = (spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    found = quality.quality_report(docs, labels).join(labels, "doc_id").filter("held_out").toPandas()
    assert (found.predicted == found.quality).mean() > 0.85


def test_fitting_quality_needs_little_memory_beside_the_features():
    rng = np.random.default_rng(3)
    x, label = rng.random((2000, 1000), np.float32), (rng.random(2000) < 0.5).astype(np.float32)
    tracemalloc.start()
    try:
        quality.fit(x, label, steps=2)
        assert tracemalloc.get_traced_memory()[1] < 1.5 * x.nbytes
    finally:
        tracemalloc.stop()


def test_quality_without_labels_is_undecided(docs):
    none = docs.select("doc_id", F.lit(1).alias("quality")).limit(0)
    assert {round(r.score, 6) for r in quality.quality_report(docs, none).collect()} == {0.5}


def test_pseudonyms_keep_format_and_links(spark):
    # Personal data made up for the test.
    texts = ["born 1987-03-12", "card 4111 1111 1111 1111", "no card 4111111111111112", "from 10.0.0.1. and 999.1.1.1", "+1 (325) 555-8094",
             "a.b9@x.org and a.b9@x.org", None, "", "version 2.0, page 12"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "key").orderBy("id").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 0, 1, 1, 2, 0, 0, 0]
    assert [r.text for r in rows if not r.n_replaced] == [texts[i] for i in (2, 6, 7, 8)]
    assert rows[3].text.endswith("and 999.1.1.1") and rows[5].text.split(" and ")[0] == rows[5].text.split(" and ")[1]
    days = spark.sql("SELECT cast(date_add(date'2000-01-01', cast(id AS int)) AS string) AS d FROM range(0, 146097, 97)")
    moved = days.select(pseudonyms.pseudonym(F.col("d"), "key").alias("p"))
    assert moved.distinct().count() == days.count()
    assert moved.filter(~F.col("p").rlike("^2[0-3][0-9]{2}-[0-9]{2}-[0-9]{2}$")).count() == 0


def test_labels_of_other_documents_take_no_places(spark, docs, scratch_dir):
    others = spark.range(1000, 3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    own = docs.filter("doc_id < 20").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).distinct()
    assert quality.train_quality_model(docs, others.unionByName(own), rows=10)["rows"] >= 10
    others.write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.keep_good_quality(spark, docs, scratch_dir).count() == docs.count()


def test_phone_numbers_of_other_countries(spark):
    # Phone numbers made up for the test, with the part that stays.
    numbers = {"+49 30 12345678": "+49 ", "+33 6 12 34 56 78": "+33 ", "+34 612 345 678": "+34 ", "+1 325 555 8094": "+1 ", "+13255558094": "+1",
               "+4930123456": "+49", "+44 (0)20 7946 0958": "+44 (", "325 555 8094": ""}
    rows = pseudonyms.pseudonymize(spark.createDataFrame([(n, f"call {n}, please") for n in numbers], "number string, text string"), "key").collect()
    for r in rows:
        assert r.n_replaced == 1 and r.number not in r.text and r.text.startswith("call " + numbers[r.number]) and r.text.endswith(", please")


def test_numbers_keep_their_link_in_every_notation(spark):
    # Made-up numbers.
    forms = [["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
             ["325-555-8094", "(325) 555-8094", "+1 325 555 8094", "325.555 8094"]]
    for same in forms:
        found = pseudonyms.pseudonymize(spark.createDataFrame([(i, f"call {v} now") for i, v in enumerate(same)], "doc_id int, text string"), "k").collect()
        new = [r.text[5:-4] for r in sorted(found, key=lambda r: r.doc_id)]
        assert len({re.sub(r"^\+1|[^0-9]", "", v) for v in new}) == 1
        for old, v in zip(same, new):
            assert v != old and re.sub("[0-9]", "0", v) == re.sub("[0-9]", "0", old)


def test_card_numbers_beside_other_digits(spark):
    # Card numbers, dates and codes made up for the test.
    texts = ["4111 1111 1111 1111 12/25", "4111111111111111 123", "2024 4111 1111 1111 1111", "123456 4111 1111 1111 1111",
             "4111 1111 1111 1111 5500 0000 0000 0004", "4111 1111 1111 1112 12/25"]
    rows = pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "key").orderBy("id").collect()
    assert [r.n_replaced for r in rows] == [1, 1, 1, 1, 2, 0]
    assert rows[0].text.endswith(" 12/25") and rows[1].text.endswith(" 123") and rows[2].text.startswith("2024 ")
    assert rows[0].text[:19] == rows[2].text[5:] == rows[3].text[7:] == rows[4].text[:19] != texts[0][:19]


@pytest.mark.parametrize("operator", [
    minhash_dedup.near_duplicates, line_dedup.drop_shared_lines, mixing.mix_sources, lambda d: bpe.encode_texts(d, {bytes([b]): b for b in range(256)}),
    lambda d: lattice_lm.score_texts(d, {"▁a": -1.0}), lambda d: pseudonyms.pseudonymize(d, "key")])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
