"""Exact token counts of every prefix of a text, under a byte-level BPE vocabulary.

A sequence of tokens is what the vocabulary's merges give exactly when every two
neighbours in it are. So the last token of each prefix follows from those of
shorter prefixes, and one pass over a text yields the token count of all its
prefixes. The counts are kept beside the text and then answer how many tokens a
cut leaves, or where to cut for a budget, without encoding anything again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

# How the vocabulary splits a text before its merges apply.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# White space whose last character goes with what follows.
SPACE = regex.compile(r"\s{2,}(?=\S)")
# Places where a long text can be cut in two without changing its tokens.
CUT = regex.compile(r"(?<=\S)(?= \S)")
LONG = 1 << 20
# Every character up to here has its class in all editions of Unicode.
BEYOND = re.compile("[^\0-\u0377]")
KNOWN = 400_000


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters that are letters only in later editions of Unicode."""
    free = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)])
    edges = np.flatnonzero(np.diff(free, prepend=False, append=False)).reshape(-1, 2)
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.tolist()) + "]")


class _Known(dict):
    """Results by key, kept for the keys seen first."""

    def __init__(self, find) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(self) < KNOWN:
            self[key] = found
        return found


class PrefixCounter:
    """Counts the tokens of every prefix of a text, as the tokenizer of `path` gives them."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        self.tokenizer = Tokenizer.from_file(path)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        # Every end of a token, and whether it is a whole token itself.
        self.ends = {t[i:]: False for t in spec["model"]["vocab"] for i in range(len(t))}
        self.ends.update(dict.fromkeys(spec["model"]["vocab"], True))
        # Bytes without a visible character of their own are written as those from U+0100 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(shown))
        self.written = dict(zip(hidden, range(0x100, 0x100 + len(hidden)), strict=True))
        self.follows = _Known(self._follows)
        self.steps = _Known(self._steps)
        self.excess = _Known(self._excess)

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether the merges leave these two tokens as they are (the first may be empty)."""
        return [t.value for t in self.tokenizer.model.tokenize("".join(pair))] == [t for t in pair if t]

    def _counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece, the empty one included."""
        body, ends, follows = piece.encode().decode("latin-1").translate(self.written), self.ends, self.follows
        last, counts, start = [""], [0], 0
        for end in range(1, len(body) + 1):
            # Only one token can be the last. Mostly it is the one before, grown by a character.
            token = body[start:end]
            if not (ends.get(token) and follows[last[start], token]):
                start = end - 1
                while not (ends[token := body[start:end]] and follows[last[start], token]):
                    start -= 1
            last.append(token)
            counts.append(counts[start] + 1)
        if piece.isascii():
            return counts
        data = piece.encode() + b"\0"
        return [counts[i] for i in range(len(data)) if data[i] & 0xC0 != 0x80]

    def _steps(self, piece: str) -> bytes:
        """By how much each character of a piece changes the count."""
        counts = self._counts(piece)
        if piece in ("'re", "'ve", "'ll"):  # without its last letter, this is two pieces
            counts[2] = 2
        return np.diff(counts).astype("<i4").tobytes()

    def _excess(self, space: str) -> int:
        """What white space counts on its own beyond its count before more text."""
        return self._counts(space)[-1] - self._counts(space[:-1])[-1] - self._counts(space[-1])[-1]

    def _pieces(self, text: str) -> list[str]:
        if not text.isascii() and BEYOND.search(text) and _unassigned().search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def _plain(self, text: str) -> np.ndarray:
        """The counts of a text without special tokens."""
        parts, start = [], 0
        while len(text) - start > LONG and (cut := CUT.search(text, start + LONG)):
            parts.append(text[start : cut.start()])
            start = cut.start()
        steps = [s for part in [*parts, text[start:]] for s in map(self.steps.__getitem__, self._pieces(part))]
        counts = np.cumsum(np.frombuffer(b"".join(steps), "<i4"), dtype=np.int64)
        for space in SPACE.finditer(text):
            counts[space.end() - 1] += self.excess[space[0]]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """The token count of text[:1], text[:2] and so on up to the whole text."""
        found, before, start = [], 0, 0
        for special in self.special.finditer(text):
            # Until its last character is there, a special token is plain text.
            counts = self._plain(text[start : special.end() - 1]) + before
            at = special.start() - start
            before = int(counts[at - 1]) + 1 if at else before + 1
            found += [counts, [before]]
            start = special.end()
        return np.concatenate([*found, self._plain(text[start:]) + before]).astype(np.int64)


@lru_cache(maxsize=2)
def load_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _packed(counts: np.ndarray) -> bytes:
    """The changes from count to count, one byte each, or four where one byte can't hold them."""
    steps = np.diff(counts, prepend=0)
    small = steps.astype("<i1")
    return (small if (small == steps).all() else steps.astype("<i4")).tobytes()


def unpack_counts(steps: bytes, n_chars: int) -> np.ndarray:
    """The token count of every prefix, from the column `steps` of `prefix_counts`."""
    return np.cumsum(np.frombuffer(steps, f"<i{len(steps) // max(n_chars, 1) or 1}"), dtype=np.int64)


def prefix_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """(key, n_bytes, n_chars, n_tokens, steps) of every document.

    n_tokens is what the vocabulary's tokenizer gives for the whole text, special
    tokens inside it included, without any added. `steps` holds the count of every
    prefix as changes from character to character; `tokens_within`, `cuts_within`
    and `unpack_counts` read it. A null text counts as an empty one, which has no
    tokens. Each row is counted by itself where it lies: repeated keys stay, nothing
    is shuffled, and other columns are not read.
    """
    path = vocabulary or default_vocabulary()
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(path)
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                texts = pc.fill_null(batch.column(1), "")
                counts = [counter.counts(t) for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pc.binary_length(texts).cast(pa.int64()),
                        pa.array([len(c) for c in counts], pa.int64()),
                        pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                        pa.array(map(_packed, counts), pa.binary()),
                    ],
                    names=[key, "n_bytes", "n_chars", "n_tokens", "steps"],
                )

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_bytes bigint, n_chars bigint, n_tokens bigint, steps binary"
    )


def _answered(counted: DataFrame, name: str, answer) -> DataFrame:
    """`counted` with `answer` of each row's counts in place of `steps`."""
    schema = counted.drop("steps").schema.add(name, LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["steps"].to_pylist(), batch["n_chars"].to_pylist(), strict=True)
            found = pa.array([answer(unpack_counts(steps, n)) for steps, n in rows], pa.int64())
            yield batch.drop_columns(["steps"]).append_column(name, found)

    return counted.mapInArrow(run, schema)


def tokens_within(counted: DataFrame, chars: int) -> DataFrame:
    """How many tokens each document has when cut after `chars` characters (column `tokens`).

    Takes the rows of `prefix_counts`; shorter documents keep their full count."""
    return _answered(counted, "tokens", lambda counts: int(counts[:chars][-1]) if chars and len(counts) else 0)


def cuts_within(counted: DataFrame, tokens: int) -> DataFrame:
    """The longest prefix of each document that has at most `tokens` tokens, in characters (column `cut`).

    Takes the rows of `prefix_counts`. A longer prefix can have fewer tokens than a
    shorter one, so this is not always where the budget is first exceeded."""

    def longest(counts: np.ndarray) -> int:
        fitting = np.flatnonzero(counts <= tokens)
        return int(fitting[-1]) + 1 if len(fitting) else 0

    return _answered(counted, "cut", longest)
