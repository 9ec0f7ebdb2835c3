"""Log probability of whole texts under a subword lattice: all ways to cut a word into pieces count.

The pieces and their order of preference come from an existing vocabulary. A forward recursion in log
space adds up the probabilities of all segmentations of a word. Two more arcs span whole words: one for
words seen in the corpus, weighted by how often they occur there, and one for words seen earlier in the
same text, weighted by their share of it so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import exp, inf, log, log1p

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from plateline.llm.scratch import Scratch

#: Words at least this share of all tokens are sent to every task: there cannot be more than its inverse.
FREQUENT_SHARE = 2.0 ** -19
SMOOTHING = 0.1
#: Probability that a word repeats one of the words before it in its text.
REPEAT = 0.2
START = "▁"


def piece_weights(model_file: str) -> dict[str, float]:
    """Natural log probability of each piece of a SentencePiece vocabulary.

    Merge vocabularies score a piece by minus its rank; probabilities then follow Zipf's law, in
    proportion to 1 / (rank + 10). Byte pieces, which stand for rare characters, share one hundredth.
    """
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    scores = {i: model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    ranked = min(scores.values()) < -100
    weights = {i: 1 / (10 - s) if ranked else exp(s) for i, s in scores.items()}
    total = sum(weights.values())
    known = {model.id_to_piece(i): log(0.99 * w / total) for i, w in weights.items() if w > 0}
    return known | {f"<0x{b:02X}>": log(0.01 / 256) for b in range(256)}


class Lattice:
    """All ways to cut a word into pieces, with their probabilities."""

    def __init__(self, pieces: dict[str, float]):
        self.bytes = [pieces.get(f"<0x{b:02X}>", -20.0) for b in range(256)]
        # Every prefix of a piece is a key, so that a search can stop where no piece goes on.
        self.prefixes = dict.fromkeys(p[:k] for p in pieces for k in range(1, len(p))) | pieces
        self.chances = {p: 0.0 if w is None else exp(w) for p, w in self.prefixes.items()}

    def forward(self, text: str, arcs: list | None = None) -> list[float]:
        """Log probability of reaching each position of `text` over all paths; `arcs` gets (start, end, weight)."""
        n, prefixes = len(text), self.prefixes
        total = [0.0] + [-inf] * n
        for i in range(n):
            here = total[i]
            for j in range(i + 1, n + 1):
                part = text[i:j]
                weight = prefixes.get(part, False)
                if j == i + 1 and not weight:  # a character that is no piece is spelt in bytes
                    spelt = sum(self.bytes[b] for b in part.encode())
                    total[j] = here + spelt if total[j] == -inf else np.logaddexp(total[j], here + spelt)
                    if arcs is not None:
                        arcs.append((i, j, spelt))
                if weight is False:
                    break
                if weight is None:
                    continue
                a, b = total[j], here + weight
                total[j] = b if a == -inf else a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))
                if arcs is not None:
                    arcs.append((i, j, weight))
        return total

    def log_probability(self, word: str) -> float:
        return float(self.forward(START + word)[-1])

    def expected_pieces(self, word: str) -> Iterator[tuple[str, float]]:
        """How often each piece occurs in `word`, averaged over all segmentations."""
        text, arcs = START + word, []
        n, find = len(text), self.chances.get
        total = [1.0] + [0.0] * n
        for i in range(n):
            here = total[i]
            for j in range(i + 1, n + 1):
                chance = find(text[i:j])
                if j == i + 1 and not chance:
                    spelt = exp(sum(self.bytes[b] for b in text[i].encode()))
                    total[j] += here * spelt
                    arcs.append((i, j, spelt))
                if chance is None:
                    break
                if chance:
                    total[j] += here * chance
                    arcs.append((i, j, chance))
        if total[n] < 1e-200:  # plain probabilities are faster, but too small for a double in a long word
            yield from self._expected_in_long(text)
            return
        onward = [0.0] * n + [1 / total[n]]  # probability of the rest of the word, as a share of the whole word's
        for i, j, chance in reversed(arcs):
            rest = chance * onward[j]
            onward[i] += rest
            if find(text[i:j]):  # not a character spelt in bytes
                yield text[i:j], total[i] * rest

    def _expected_in_long(self, text: str) -> Iterator[tuple[str, float]]:
        arcs = []
        total = self.forward(text, arcs)
        through = [0.0] * len(text) + [1.0]  # share of the word's probability that runs through a position
        for i, j, weight in reversed(arcs):
            share = through[j] * exp(total[i] + weight - total[j])
            through[i] += share
            if self.chances.get(text[i:j]):
                yield text[i:j], share


def in_training(doc_id: str = "doc_id") -> Column:
    """Nine of ten documents, by a checksum of doc_id; documents without one are among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 != 0, F.lit(True))


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _count(batches):
    for batch in batches:
        seen, learned = Counter(), Counter()
        for text, train in zip(batch.column("text").to_pylist(), batch.column("train").to_pylist()):
            (learned if train else seen).update(_words(text))
        words = list(learned) + [w for w in seen if w not in learned]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array([learned[w] for w in words], pa.int64())], ["word", "n"])


def adapt_pieces(words: DataFrame, pieces: dict[str, float], passes: int = 2) -> dict[str, float]:
    """Fit the piece weights to the distinct `words` (word binary), starting from those given.

    Each pass replaces a piece's weight by its expected share of all pieces; pieces that no word needs
    keep a small one. There are at most as many results as pieces.
    """
    for _ in range(passes):
        shared = words.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches):
            lattice, counts = Lattice(shared.value), Counter()
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    for piece, share in lattice.expected_pieces(word.decode("utf-8", "replace")):
                        counts[piece] += share
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())], ["piece", "n"])

        found = {r.piece: r.n for r in words.mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        total = sum(found.values()) + 0.01 * len(pieces)
        pieces = {p: log((found.get(p, 0) + 0.01) / total) for p in pieces}
    return pieces


def _weigh(pieces: Broadcast):
    def run(batches):
        lattice = Lattice(pieces.value)
        for batch in batches:
            found = [lattice.log_probability(w.decode("utf-8", "replace")) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("word", "n")), pa.array(found, pa.float64())], ["word", "n", "lattice"])
    return run


def _repeats(words: np.ndarray) -> np.ndarray:
    """For each place in a sequence of numbers, the share of the places before it that hold the same number."""
    order = np.argsort(words, kind="stable")
    ranked = words[order]
    new = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(words) else np.zeros(0, np.int64)
    earlier = np.empty(len(words))
    earlier[order] = np.arange(len(words)) - np.repeat(new, np.diff(np.append(new, len(words))))
    return earlier / np.maximum(np.arange(len(words)), 1)


def _look_up(frequent: Broadcast):
    """Per document the sums over frequent words, and its other words as rows of their own."""
    def run(batches):
        words, values = frequent.value
        number = {w: i for i, w in enumerate(words)}
        for batch in batches:
            sums, sizes, rare, owner, shares = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens, others = _words(text), {}
                at = np.array(list(map(number.get, tokens, repeat(-1))), np.int64)
                unknown = np.flatnonzero(at < 0)
                for i in unknown:
                    at[i] = ~others.setdefault(tokens[i], len(others))
                again, common = _repeats(at), at >= 0
                known, base, chance = values[at[common]].T
                sums.append((known.sum(), base.sum(), np.log10((1 - REPEAT) * chance + REPEAT * again[common]).sum()))
                sizes.append(len(tokens) + 1)
                rare += [tokens[i] for i in unknown]
                shares += again[unknown].tolist()
                owner += [row] * len(unknown)
            if not sizes:
                continue
            sums, n, m = np.array(sums), len(sizes), len(rare)
            key = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([key, key.take(pa.array(owner, pa.int64()))]), pa.array([None] * n + rare, pa.binary()),
                 pa.array([0.0] * n + shares, pa.float64()), pa.concat_arrays([batch.column("doc_id"), pa.nulls(m, pa.int64())]),
                 pa.array(sizes + [None] * m, pa.int64()),
                 *(pa.concat_arrays([pa.array(sums[:, k]), pa.nulls(m, pa.float64())]) for k in range(3))],
                ["row", "word", "repeat", "doc_id", "n_tokens", "known", "base", "score"])
    return run


def score_texts(docs: DataFrame, pieces: dict[str, float], train: Column | None = None) -> DataFrame:
    """Log10 probability of every text of `docs` (doc_id, text), with words counted over the rows where `train` holds.

    Texts are lower-cased (A-Z) and cut at ASCII white space; each ends with one end token, so null and
    empty texts have one token. A word's probability mixes its share of the training tokens with its
    lattice probability; the lattice gets the share of words seen only once, which estimates how often
    new words come. Words that a text repeats are likelier than new ones. Returns one row per input row: doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (words alone, with 0.1 added to every count) and score.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lattice")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), (in_training() if train is None else train).alias("train"))
    counted = texts.select("text", "train").mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = scratch.save(counted, "counts")
    ends = texts.filter("train").count()
    total, kinds, once = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    total, kinds = total + ends, kinds + (ends > 0)
    new = (once + 1) / (total + 2)
    is_frequent = F.col("n") >= max(1.0, total * FREQUENT_SHARE)
    known_words = counted.filter("n > 0").select("word").repartition(spark.sparkContext.defaultParallelism)
    pieces = spark.sparkContext.broadcast(adapt_pieces(known_words, pieces))
    words = scratch.save(counted.mapInArrow(_weigh(pieces), "word binary, n long, lattice double"), "words")
    scratch.drop("counts")

    def base(n):
        return F.log10((n + SMOOTHING) / (total + SMOOTHING * (kinds + 1)))

    chance = (1 - new) * F.col("n") / max(total, 1) + new * F.exp("lattice")
    valued = words.select("word", "n", "lattice", (F.col("n") > 0).cast("double").alias("known"), base(F.col("n")).alias("base"),
                          chance.alias("chance"))
    frequent = valued.filter(is_frequent).toArrow()
    table = np.column_stack([frequent.column(c).to_numpy() for c in ("known", "base", "chance")])
    shared = spark.sparkContext.broadcast((frequent.column("word").to_pylist(), table))
    found = scratch.save(texts.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "text").mapInArrow(
        _look_up(shared), "row long, word binary, repeat double, doc_id long, n_tokens long, known double, base double, score double"), "found")

    likely = (1 - REPEAT) * F.col("chance") + REPEAT * F.col("repeat")
    # The probability of a long new word may be too small for a double; its logarithm is not.
    score = F.when(likely > 1e-290, F.log10(likely)).otherwise((F.col("lattice") + log((1 - REPEAT) * new)) / log(10))
    rare = (found.filter("word is not null").select("row", "word", "repeat").join(valued.filter(~is_frequent), "word")
            .select("row", "known", "base", score.alias("score")))
    whole = found.filter("word is null").select("row", "doc_id", "n_tokens", "known", "base", "score")
    end_base = float(np.log10((ends + SMOOTHING) / (total + SMOOTHING * (kinds + 1))))
    end_score = float(np.log10((1 - REPEAT) * ((1 - new) * ends / max(total, 1) + new * 1e-6)))
    return (whole.unionByName(rare, allowMissingColumns=True).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), *[F.sum(c).alias(c) for c in ("known", "base", "score")])
            .select("doc_id", "n_tokens", (F.col("known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") + end_base).alias("base_score"), (F.col("score") + end_score).alias("score")))


def likelihood_report(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Scores of all documents, marking those that were held out of the counts."""
    return score_texts(docs, pieces).select("doc_id", (~in_training()).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
