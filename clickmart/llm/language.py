"""Log-likelihood of documents under a gated recurrent language model.

Common words have weights of their own; all others are grouped by their ending,
and the network predicts the group. Within a group, a word's share comes from
its count in the whole corpus, so nothing about rare words has to be learned by
the network or held in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import held_out, summed
from clickmart.llm.recurrent import Network, Shape
from clickmart.sources.lake import stored

END = b"\n"
SMOOTH = 0.1
SHAPE = Shape(groups=32, size=32, singles=64)
# A word is frequent from one in this many tokens on, so there are at most as many such words.
FREQUENT = 1_000_000
FLUSH = 300_000
# The network reads a small corpus up to four times, until it has seen this many tokens.
LEAST_TOKENS = 1_200_000
REPLICA_TOKENS = 4_000_000
ROUNDS = 2


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then one end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def _hash(word: bytes) -> int:
    h = xxhash.xxh64_intdigest(word)
    return h - (1 << 64) if h >> 63 else h


def _ending(word: bytes) -> int:
    return int.from_bytes(word[-2:], "big")


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """(word, ending, c) for every distinct word, words given by a 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(list(map(_hash, counts)), pa.int64()),
                    pa.array(list(map(_ending, counts)), pa.int32()),
                    pa.array(list(counts.values()), pa.int64()),
                ],
                names=["word", "ending", "c"],
            )

        for batch in batches:
            for one in batch.column(0):
                counts.update(tokens(one.as_py()))
                if len(counts) > FLUSH:
                    yield rows()
                    counts.clear()
        yield rows()

    seen = docs.select(text).mapInArrow(run, "word bigint, ending int, c bigint")
    return seen.groupBy("word", "ending").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """What tasks know of the corpus: frequent words and sums over the others by ending."""

    frequent: dict[int, int]  # word hash -> place
    symbols: np.ndarray  # of each place, then of each group of endings
    logs: np.ndarray  # log10 of the smoothed count at each place; 0 for groups
    shares: np.ndarray  # log10 of what a symbol's counts are divided by; 0 for words with weights
    endings: dict[int, int]
    start: np.ndarray  # count of each symbol


class Places(dict):
    """Place of each word; `rare` collects the hashes of words that are not frequent."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.frequent, self.endings = vocabulary.frequent, vocabulary.endings
        self.first = len(self.frequent)
        self.other = SHAPE.singles - 1
        self.rare: list[int] = []

    def __missing__(self, word: bytes) -> int:
        mark = _hash(word)
        place = self.frequent.get(mark)
        if place is None:
            self.rare.append(mark)
            return self.first + self.endings.get(_ending(word), self.other)
        self[word] = place
        return place

    def of(self, words: list[bytes]) -> np.ndarray:
        self.rare = []
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    """Collects the frequent words and, for the words without weights, sums by ending (two bytes)."""
    common = counts.where(F.col("c") * FREQUENT >= total).toArrow().sort_by([("c", "descending"), ("word", "ascending")])
    words, ends, c = (common[n].to_numpy() for n in ("word", "ending", "c"))
    own = min(SHAPE.words, len(words))
    sums = {r.ending: [r.c, r.v] for r in counts.groupBy("ending").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect()}
    for e, n in zip(ends[:own].tolist(), c[:own].tolist(), strict=True):
        sums[e][0] -= n
        sums[e][1] -= 1
    ranked = sorted(sums, key=lambda e: (-sums[e][0], e))
    endings = {e: i for i, e in enumerate(ranked[: SHAPE.singles - 1])}
    grouped = np.zeros((SHAPE.singles, 2))
    for e, pair in sums.items():
        grouped[endings.get(e, SHAPE.singles - 1)] += pair
    places = np.array([endings.get(e, SHAPE.singles - 1) for e in ends.tolist()], dtype=np.int64) + SHAPE.words
    places[:own] = np.arange(own)
    groups = np.arange(SHAPE.words, SHAPE.symbols)
    shares = np.zeros(SHAPE.symbols)
    shares[SHAPE.words :] = np.log10(grouped[:, 0] + SMOOTH * (grouped[:, 1] + 1))
    start = np.zeros(SHAPE.symbols)
    start[:own], start[SHAPE.words :] = c[:own], grouped[:, 0]
    return Vocabulary(
        dict(zip(words.tolist(), range(len(words)), strict=True)),
        np.concatenate([places, groups]),
        np.concatenate([np.log10(c + SMOOTH), np.zeros(SHAPE.singles)]),
        shares,
        endings,
        start,
    )


def learn(docs: DataFrame, text: str, known: Vocabulary) -> Network:
    """A network trained on all documents.

    Replicas learn from documents of their own, all from the same weights, and
    are averaged after each round. Each document belongs to one round."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, symbols = Places(shared.value), shared.value.symbols.astype(np.int16)
        for batch in batches:
            texts = [symbols[places.of(tokens(t.as_py()))].tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["symbols"])

    encoded = stored(docs.select(text).mapInArrow(encode, "symbols binary"), "language")
    size = (encoded.agg(F.sum(F.length("symbols"))).first()[0] or 0) // 2
    network = Network.start(SHAPE, known.start)
    if not size:
        return network
    replicas = math.ceil(size / REPLICA_TOKENS)
    passes = min(4, math.ceil(LEAST_TOKENS / size))
    for step in range(ROUNDS):
        flat = network.flat

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts = [np.frombuffer(t, np.int16).astype(np.int64) for b in batches for t in b.column(0).to_pylist()]
            if texts:
                mine, weight = Network(SHAPE, flat), float(sum(map(len, texts)))
                mine.train(texts, rate=0.01 / (1 + step), passes=passes, seed=step)
                found = np.append(mine.flat.astype(np.float64), 1.0) * weight
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], names=["total"])

        half = encoded.where(F.pmod(F.xxhash64("symbols"), F.lit(ROUNDS)) == step)
        found = summed(half.repartition(replicas).mapInArrow(train, "total binary"))
        if found is not None:
            network = Network(SHAPE, found[:-1] / found[-1])
    return network


def log_likelihood(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    score is the model's log10 probability of the whole text, its end included;
    base_score is that of smoothed word counts alone. Both learn only from rows
    outside the held-out fold, and treat a word that these lack as one more word
    that was never seen. A null text is empty: its end is its only token.
    Words are compared by 64-bit hashes. Columns other than key and text are
    not read.
    """
    spark = docs.sparkSession
    learned = docs.where(~held_out(key, folds))
    counts = stored(word_counts(learned, text), "language")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    known = vocabulary(counts, total)
    network = learn(learned, text, known)
    shared = spark.sparkContext.broadcast((known, network.flat))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = shared.value
        places, network = Places(known), Network(SHAPE, flat)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            texts, rare, sizes, sums, fixed = [], [], [], [], []
            for one in batch.column(1):
                at = places.of(tokens(one.as_py()))
                symbols = known.symbols[at]
                texts.append(symbols.astype(np.int16))
                rare.append(places.rare)
                sizes.append(len(at))
                sums.append(known.logs[at].sum())
                tail = symbols >= SHAPE.words
                fixed.append(known.logs[at[tail]].sum() - known.shares[symbols[tail]].sum())
            scores = network.score(texts) / math.log(10) + np.array(fixed) if texts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(range(row, row + len(texts)), pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(scores, pa.float64()),
                    pa.array(rare, pa.list_(pa.int64())),
                ],
                names=[key, "row", "n_tokens", "sums", "model", "rare"],
            )
            row += len(texts)

    scored = stored(
        docs.select(key, text).mapInArrow(
            run, f"`{key}` {kind}, row bigint, n_tokens bigint, sums double, model double, rare array<bigint>"
        ),
        "language",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("c") * FREQUENT < total).select("word", "c"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("c", F.lit(0)) + SMOOTH)).alias("more"), F.sum(F.when(F.col("c").isNull(), 1).otherwise(0)).alias("unknown"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        key,
        held_out(key, folds).alias("held_out"),
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("sums") + more - F.col("n_tokens") * math.log10(total + SMOOTH * (distinct + 1))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
