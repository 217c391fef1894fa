"""Benchmark passages inside training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so a
passage with replaced words still shares seeds with the original. Documents and
benchmark items are joined on seed hashes; around each hit the words are then
compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.lake import stored


WORD = re.compile(r"\w+")
WINDOW = 13
SHARE = 0.75
# Positions that count (1) and that are ignored (0), by the words in a passage. However
# the quarter of its words that may differ is spread, one of the masks fits between them.
MASKS = {
    5: ("11101", "10111", "11011", "1111"),
    6: ("110011", "1111"),
    7: ("11011",),
    8: ("101101", "11011", "11000011"),
    9: ("111101", "1100111", "110010011", "101111"),
    10: ("11001101", "101010011", "1101011"),
    11: ("1100111", "110101001"),
    12: ("111011", "1100000111", "1101011", "10010001011"),
    13: ("111011", "1100001011", "1101001000001"),
}
FILTER_BITS = 1 << 26
KNOWN_WORDS = 500_000


class _Hashes(dict):
    """64-bit hashes by word, kept for the words seen first."""

    def __missing__(self, word: str) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found


_hashes = _Hashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, ignoring case and punctuation; no hash is 0."""
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words)) | np.uint64(1)


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the masked words at every position where the mask fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, len(mask), dtype=np.uint64)
    for i, counts in enumerate(mask):
        if counts == "1":
            total = (total ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def _around(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """For each position, the words of all windows that hold it; 0 outside the text."""
    padded = np.concatenate([np.zeros(WINDOW, np.uint64), words, np.zeros(WINDOW, np.uint64)])
    return [padded[p + 1 : p + 2 * WINDOW].view(np.int64) for p in at]


def _seeds(
    df: DataFrame, key: str, text: str, masks: tuple[str, ...] = (), wanted: np.ndarray | None = None
) -> DataFrame:
    """(seed, key, at, around, n_words) for every seed that `wanted` may hold (None: all).

    Without `masks`, each text has those of its own length."""
    kind = df.schema[key].dataType.simpleString()
    shared = df.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            seeds, ids, places, near, sizes = [], [], [], [], []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = word_hashes(body.as_py())
                for mask in masks or MASKS.get(min(len(words), WINDOW), ()):
                    hashes = seed_hashes(words, mask)
                    if bits is None:
                        at = np.arange(len(hashes))
                    else:
                        slot = hashes & np.uint64(FILTER_BITS - 1)
                        at = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    seeds += hashes[at].view(np.int64).tolist()
                    ids += [doc] * len(at)
                    places += at.tolist()
                    near += _around(words, at)
                    sizes += [len(words)] * len(at)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seeds, pa.int64()),
                    pa.array(ids, batch.schema.field(0).type),
                    pa.array(places, pa.int64()),
                    pa.array(near, pa.list_(pa.int64())),
                    pa.array(sizes, pa.int64()),
                ],
                names=["seed", "id", "at", "around", "n_words"],
            )

    return df.select(key, text).mapInArrow(
        run, f"seed bigint, id {kind}, at bigint, around array<bigint>, n_words bigint"
    )


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every seed's last bits: it passes all
    true seeds whatever the benchmark's size, and few others."""
    slots = (
        seeds.select(F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("slot"))
        .groupBy(F.expr("slot div 8").alias("octet"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits"))
    )
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for octet, bits in slots.toLocalIterator():
        bitmap[octet] = bits
    return bitmap


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(key, item_key, start, matched_words) of every document that holds a passage of an item.

    A document holds a passage if some 13 consecutive words of an item (the
    whole item, if shorter) stand in the document with at least three quarters
    of the words equal, place by place. `start` is the word at which the best
    such window of the document begins and `matched_words` its equal words;
    case and punctuation don't count. Items of fewer than five words say too
    little to be recognised and never match, nor do null or empty texts. There
    is one row per pair of document and item, however often the passage
    occurs. Other columns of both tables are not read.
    """
    items = stored(benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("body")), "benchmark")
    held = stored(
        _seeds(items, "item", "body")
        .select("seed", F.col("id").alias("item"), F.xxhash64("around").alias("passage"), F.col("around").alias("item_around"), F.least("n_words", F.lit(WINDOW)).cast("int").alias("size")),
        "benchmark",
    )
    # Documents are compared with each passage once, however many items hold it.
    known = stored(held.drop("item").dropDuplicates(["seed", "passage"]), "benchmark")
    holders = held.select("passage", F.col("item").alias(item_key)).distinct()
    lengths = {WINDOW} | {r[0] for r in known.select("size").distinct().collect()}
    masks = tuple(dict.fromkeys(m for n in sorted(lengths) for m in MASKS[n]))
    hits = _seeds(docs, key, text, masks, _seed_filter(known))
    # A window must lie inside both texts: one place outside outweighs all equal words.
    equal = F.zip_with(
        "around", "item_around", lambda a, b: F.when((a == 0) | (b == 0), -WINDOW).when(a == b, 1).otherwise(0)
    )
    best = F.expr(
        "array_max(transform(sequence(1, size(equal) - size + 1),"
        " i -> struct(aggregate(slice(equal, i, size), 0, (s, x) -> s + x) as n, -i as i)))"
    )
    return (
        hits.join(known, "seed")
        .select(F.col("id").alias(key), "passage", "at", equal.alias("equal"), "size")
        .withColumn("best", best)
        .where(F.col("best.n") >= F.ceil(F.col("size") * SHARE))
        .groupBy(key, "passage")
        .agg(F.max(F.struct("best.n", (F.col("best.i") - F.col("at")).alias("i"))).alias("best"))
        .join(holders, "passage")
        .groupBy(key, item_key)
        .agg(F.max("best").alias("best"))
        .select(
            key,
            item_key,
            F.greatest(-F.col("best.i") - WINDOW, F.lit(0)).cast("bigint").alias("start"),
            F.col("best.n").cast("bigint").alias("matched_words"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that hold no passage of the benchmark, all columns kept."""
    held = overlaps(docs, benchmark, key, text).select(key).distinct()
    return docs.join(held, key, "left_anti")
