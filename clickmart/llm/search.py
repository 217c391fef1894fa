"""Ranked lexical search of many items over all documents at once.

Items share words, so their scores share partial sums. Term sets that several
items hold are mined once and become the inner nodes of a graph of sums: terms
at the bottom, shared sets above them, items at the top. For a block of
documents every node's scores are added up once, however many items use them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sources.lake import stored


# Letters, digits and everything beyond ASCII form terms; A-Z count as a-z.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
BLOCK_TERMS = 50_000
TABLE_CELLS = 4 << 20


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


class Plan(NamedTuple):
    """A block of items as a graph of sums. Nodes below `len(vocabulary)` are terms,
    node `len(vocabulary) + i` adds up the two earlier nodes `sums[i]`, and each item
    is the sum of the nodes in `items`."""

    keys: list
    vocabulary: dict[bytes, int]
    sums: list[tuple[int, int]]
    items: list[list[int]]


def share(keys: list, texts: list[list[bytes]]) -> Plan:
    """Mines the term sets that several items share.

    Each item's terms are put in order of how many items hold them, so that common
    sets stand side by side. Neighbours that occur together more than once are
    joined to a node, the most frequent first, until nothing is shared any more."""
    holders = Counter(t for words in texts for t in set(words))
    vocabulary = {t: i for i, (t, _) in enumerate(sorted(holders.items(), key=lambda h: (-h[1], h[0])))}
    items = [sorted(map(vocabulary.__getitem__, words)) for words in texts]
    sums: list[tuple[int, int]] = []
    while True:
        together = Counter(pair for item in items for pair in pairwise(item))
        if max(together.values(), default=0) < 2:
            return Plan(keys, vocabulary, sums, items)
        nodes: dict[tuple[int, int], int] = {}
        for at, item in enumerate(items):
            joined, i = [], 0
            while i < len(item):
                pair, following = tuple(item[i : i + 2]), tuple(item[i + 1 : i + 3])
                if together[pair] >= max(2, together[following]):
                    if pair not in nodes:
                        nodes[pair] = len(vocabulary) + len(sums)
                        sums.append(pair)
                    joined.append(nodes[pair])
                    i += 2
                else:
                    joined.append(item[i])
                    i += 1
            items[at] = joined


def _blocks(items: DataFrame, size: int) -> Iterator[Plan]:
    """Plans of all items that have terms, about `size` terms at a time."""
    keys, texts, held = [], [], 0
    for key, text in items.toLocalIterator():
        if words := terms(text):
            keys.append(key)
            texts.append(words)
            held += len(words)
        if held >= size:
            yield share(keys, texts)
            keys, texts, held = [], [], 0
    if keys:
        yield share(keys, texts)


def _term_counts(docs: DataFrame, vocabulary) -> DataFrame:
    """(id, n, terms, counts) per document: all its terms' number, and those of the
    vocabulary with how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            sizes, found = [], []
            for body in batch.column(1):
                words = terms(body.as_py())
                ids = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
                sizes.append(len(words))
                found.append(np.unique(ids[ids >= 0], return_counts=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([t.astype("<i4").tobytes() for t, _ in found], pa.binary()),
                    pa.array([c.astype("<i4").tobytes() for _, c in found], pa.binary()),
                ],
                names=["id", "n", "terms", "counts"],
            )

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n bigint, terms binary, counts binary")


def _numbers(column: pa.Array) -> np.ndarray:
    """All 32-bit numbers of a binary column, one row after another."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def _holders(counts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the vocabulary's `size` terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(_numbers(batch.column(0)), minlength=size)
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], names=["term", "docs"])

    held = np.zeros(size, np.int64)
    found = counts.select("terms").mapInArrow(run, "term bigint, docs bigint")
    for term, docs in found.groupBy("term").agg(F.sum("docs")).collect():
        held[term] = docs
    return held


def _best(found: pa.Table, top: int) -> pa.Table:
    """Each item's `top` rows: highest score first, equal scores by id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _scored(counts: DataFrame, shared, weights: np.ndarray, docs: int, length: int, top: int) -> DataFrame:
    """(item, id, score): each task's best documents for each item of the plan."""
    kind = counts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan: Plan = shared.value
        n_terms, n_items = len(plan.vocabulary), len(plan.items)
        rows = max(64, TABLE_CELLS // (n_terms + len(plan.sums)))
        best, least = None, np.ones(n_items, np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                sums = np.zeros((n_terms + len(plan.sums), batch.num_rows), np.int64)
                per_doc = [len(t) // 4 for t in batch.column(2).to_pylist()]
                term, times = _numbers(batch.column(2)), _numbers(batch.column(3)).astype(np.int64)
                damping = 25 + 75 * batch.column(1).to_numpy() * docs // length
                doc = np.repeat(np.arange(batch.num_rows), per_doc)
                sums[term, doc] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * damping[doc]))
                for i, (a, b) in enumerate(plan.sums, n_terms):
                    np.add(sums[a], sums[b], out=sums[i])
                scores = np.stack([sums[nodes].sum(axis=0) for nodes in plan.items])
                # Later documents need at least the lowest score kept so far.
                item, doc = np.nonzero(scores >= least[:, None])
                found = pa.table(
                    {"item": pa.array(item), "id": batch.column(0).take(pa.array(doc)), "score": pa.array(scores[item, doc])}
                )
                best = _best(found if best is None else pa.concat_tables([best, found]), top)
                kept = best["item"].to_numpy()
                full = np.flatnonzero(np.bincount(kept, minlength=n_items) == top)
                least[full] = best["score"].to_numpy()[np.searchsorted(kept, full, "right") - 1]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return counts.mapInArrow(run, f"item bigint, id {kind}, score bigint")


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    top: int = 10,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """(item_key, rank, key, score): each item's `top` best documents.

    Terms are longest stretches of letters, digits and characters beyond ASCII,
    with only A-Z lower-cased. A term weighs w = floor(1000 ln((2N+2)/(2df+1))),
    for N documents with terms and df that hold it. Where it occurs tf times among
    n terms it adds w * (10^9 tf div (1000 tf + 8m)) for each time the item has it,
    with m = 25 + 75nN div L for L terms in all documents. Only scores above 0 rank,
    and equal scores rank by key.

    Null and empty texts hold no terms: such documents are never found, such items
    have no rows. Every row of `items` is an item of its own, but rows equal in key
    and text count once. Other columns of both tables are not read.

    Items pass through the driver in blocks of about `block_terms` terms, however
    many there are. For each block the documents are read once, into the counts of
    the block's terms; no text is shuffled.
    """
    bodies, answers = docs.select(key, text), []
    context = docs.sparkSession.sparkContext
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    for plan in _blocks(items.select(item_key, item_text).distinct(), block_terms):
        counts = stored(_term_counts(bodies, context.broadcast(plan.vocabulary)), "term_counts")
        n_docs, length = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not length:
            continue
        held = _holders(counts, len(plan.vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()])
        found = _scored(counts, context.broadcast(plan), weights, n_docs, length, top)
        # Tasks' answers meet in groups first, so no item's final choice grows with the table.
        found = found.withColumn("group", F.spark_partition_id() % 256)
        for place in (["item", "group"], ["item"]):
            order = Window.partitionBy(*place).orderBy(F.desc("score"), F.asc_nulls_last("id"))
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = items.sparkSession.createDataFrame(list(enumerate(plan.keys)), f"item bigint, item_key {item_kind}")
        answers.append(
            stored(
                found.join(names, "item").select(
                    F.col("item_key").alias(item_key), "rank", F.col("id").alias(key), "score"
                ),
                "ranked_documents",
            )
        )
    if answers:
        return reduce(DataFrame.unionByName, answers)
    return docs.sparkSession.createDataFrame([], f"`{item_key}` {item_kind}, rank int, `{key}` {kind}, score bigint")
