"""Packing tokenized documents into fixed-length training sequences.

Overlong documents are first cut into full windows; the remainders are packed
best-fit decreasing: a segment tree over remaining capacities finds the
tightest open window that still takes a piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How the vocabulary's text is split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
POOL = 16_384


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class OpenWindows:
    """Open windows by remaining capacity: a segment tree counts them over capacities."""

    def __init__(self, size: int) -> None:
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, capacity: int) -> None:
        self.at[capacity].append(window)
        node = self.leaves + capacity
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns the window with the smallest capacity of at least `least`."""
        node = self.leaves + least
        while not self.count[node]:
            while node & 1:  # a right child has nothing to its right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        while node:
            self.count[node] -= 1
            node >>= 1
        return self.at[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """(window, offset) of each piece; no piece may be longer than `size`."""
    windows, placed, used = OpenWindows(size), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = windows.take(lengths[i])
        if found is None:
            found, used = (used, size), used + 1
        window, capacity = found
        placed[i] = (window, size - capacity)
        if capacity > lengths[i]:
            windows.add(window, capacity - lengths[i])
    return placed


def pack(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = 1024,
    vocabulary: str | None = None,
    pool: int = POOL,
) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most `size` ids.

    A document is its token ids and an end id (a null or empty text: the end id
    alone). Columns: key, start (ids of the document before the piece), length,
    ids (the piece as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id, offset (the piece's place in the sequence, without gaps).

    Each task packs the documents it reads, `pool` remainders at a time, so
    nothing is shuffled and memory does not grow with the table. Sequence ids
    hold the task's number, so they are unique and the same when a lost task
    runs again. Columns other than key and text are not read.
    """
    path = vocabulary or default_vocabulary()
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(path).encode_ordinary
        sequence = TaskContext.get().partitionId() << 36
        rest: list[tuple] = []
        id_type = None

        def rows(pieces: list[tuple], places: list[tuple[int, int]]) -> pa.RecordBatch:
            ids, starts, data, totals = zip(*pieces, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, id_type),
                    pa.array(starts, pa.int64()),
                    pa.array([len(d) // 4 for d in data], pa.int64()),
                    pa.array(data, pa.binary()),
                    pa.array(totals, pa.int64()),
                    pa.array([sequence + w for w, _ in places], pa.int64()),
                    pa.array([o for _, o in places], pa.int64()),
                ],
                names=[key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        def pack_rest() -> pa.RecordBatch:
            nonlocal sequence, rest
            places = best_fit_decreasing([len(p[2]) // 4 for p in rest], size)
            batch = rows(rest, places)
            sequence, rest = sequence + 1 + max(w for w, _ in places), []
            return batch

        for batch in batches:
            id_type, full = batch.schema.field(0).type, []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(body.as_py() or ""), END], dtype="<u4")
                cut = len(ids) - len(ids) % size
                full += [(doc, s, ids[s : s + size].tobytes(), len(ids)) for s in range(0, cut, size)]
                if cut < len(ids):
                    rest.append((doc, cut, ids[cut:].tobytes(), len(ids)))
                if len(full) >= 4096:
                    yield rows(full, [(i, 0) for i in range(len(full))])
                    sequence, full = sequence + len(full), []
                if len(rest) >= pool:
                    yield pack_rest()
            if full:
                yield rows(full, [(i, 0) for i in range(len(full))])
                sequence += len(full)
        if rest:
            yield pack_rest()

    return docs.select(key, text).mapInArrow(
        run,
        f"`{key}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint,"
        " sequence_id bigint, offset bigint",
    )
