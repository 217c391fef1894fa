"""Near-duplicate documents by SimHash fingerprints.

Every distinct fingerprint emits all variants within half the allowed distance.
Two fingerprints within the full distance then share a variant (they meet in
the middle), so one shuffle on variants finds all pairs without comparing
documents with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.identities import smallest_reachable
from clickmart.sources.lake import stored


SEED = 42
CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint of a whole text, as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is set if it is set in over half of the hashes of the word shingles,
    repeats included. A text of fewer words is one shingle; a text without
    words (or a null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        octets = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint) of every row, the fingerprint's 64 bits held in a bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], names=[key, "fingerprint"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint bigint")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """(key, fingerprint, component_id) of every row of `docs`.

    Documents link if their fingerprints differ in at most `max_bits` bits, an
    even number; component_id is the smallest key that links lead to, the row's
    own included. Equal fingerprints are merged before anything is compared, so
    a large group of copies costs one entry. Empty texts share fingerprint 0
    and so link with each other. Columns other than key and text are not read.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half the distance")
    marks = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = marks.groupBy("fingerprint").agg(F.min(key).alias("first"))
    flips = [
        sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)
    ]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    variants = distinct.select(
        "first",
        "fingerprint",
        F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f)) for f in signed])).alias("variant"),
    )
    # All fingerprints around one variant lie within max_bits of each other and are
    # at most as many as there are flips, so a link to the smallest loses nothing.
    met = variants.withColumn(
        "low", F.min(F.struct("first", "fingerprint")).over(Window.partitionBy("variant"))
    )
    links = met.where(
        (F.col("low.first") != F.col("first"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("low.fingerprint"))) <= max_bits)
    ).select("first", F.col("low.first").alias("other"))
    roots = smallest_reachable(links, "first", "other")
    groups = stored(
        distinct.join(roots, F.col("first") == F.col("node"), "left").select(
            "fingerprint", F.coalesce("root", "first").alias("component_id")
        ),
        "fingerprints",
    )
    return marks.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` with the smallest key of their near-duplicate group, all columns kept."""
    groups = near_duplicates(docs, key, text)
    return docs.join(groups.where(F.col(key) != F.col("component_id")).select(key), key, "left_anti")
