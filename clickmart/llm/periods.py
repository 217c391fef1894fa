"""Runs in word sequences: stretches that repeat one block of words at least four times.

The words' numbers are compressed by Re-Pair: pairs that recur are replaced by new
symbols, so text that stands in many places becomes one symbol. Each symbol's two
halves meet at one boundary, and the runs across it are looked for once, however
often the symbol occurs. Going down from the whole text then gives their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REPEATS = 4
SHORTEST = 6
GROUP_WORDS = 400_000


class Grammar(NamedTuple):
    """Symbol i stands for `size[i]` words, those from `at[i]` on among others, and is
    `left[i]` followed by `right[i]` (-1 for single words). `roots` are the symbols of
    the sequences that were compressed, and `places` where these begin."""

    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    at: np.ndarray
    roots: np.ndarray
    places: np.ndarray


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rank, occurrences) of each key: more frequent keys rank higher, and no two alike."""
    found, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    mixed = found.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    rank = np.empty(len(found), np.int64)
    rank[np.lexsort((mixed, times))] = np.arange(len(found))
    return rank[which], times[which]


def re_pair(words: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> Grammar:
    """Compresses the sequences words[place : place + size] into one grammar.

    Each round replaces every pair that recurs and outranks the pairs it overlaps, so
    the most frequent pair always goes. When no pair recurs, what is left of each
    sequence is paired up until one symbol stands for all of it."""
    at = np.concatenate([np.arange(p, p + n) for p, n in zip(places.tolist(), sizes.tolist(), strict=True)])
    known, symbol = np.unique(words[at], return_inverse=True)
    sequence = np.repeat(np.arange(len(places)), sizes)
    left, right, size, first = [np.full(len(known), -1)], [np.full(len(known), -1)], [np.ones(len(known), np.int64)], []
    spot = np.empty(len(known), np.int64)
    spot[symbol] = at
    first.append(spot)
    lengths, used, recurring = size[0], len(known), True
    while True:
        pairs = np.flatnonzero(sequence[1:] == sequence[:-1])
        if not len(pairs):
            break
        keys = symbol[pairs] * used + symbol[pairs + 1]
        if recurring:
            rank, times = _ranks(keys)
            recurring = bool((times > 1).any())
        if not recurring:
            rank, times = np.zeros(len(pairs), np.int64), np.full(len(pairs), 2)
        value = np.full(len(symbol) + 1, -1)
        value[pairs + 1] = np.where(times > 1, rank, -1)
        # Equal neighbours (one word over and over) take turns, from the first on.
        starts = np.flatnonzero(np.diff(value, prepend=-2))
        before, after = value[starts - 1], np.append(value[starts[1:]], -1)
        before[0] = -1
        top = (value[starts] > before) & (value[starts] > after)
        spans = np.diff(starts, append=len(value))
        turn = np.arange(len(value)) - np.repeat(starts, spans)
        chosen = np.flatnonzero(np.repeat(top, spans) & (turn % 2 == 0)) - 1
        made, which = np.unique(symbol[chosen] * used + symbol[chosen + 1], return_inverse=True)
        left.append(made // used)
        right.append(made % used)
        size.append(lengths[left[-1]] + lengths[right[-1]])
        spot = np.empty(len(made), np.int64)
        spot[which] = at[chosen]
        first.append(spot)
        symbol[chosen] = used + which
        lengths, used = np.concatenate([lengths, size[-1]]), used + len(made)
        kept = np.ones(len(symbol), bool)
        kept[chosen + 1] = False
        symbol, at, sequence = symbol[kept], at[kept], sequence[kept]
    return Grammar(*map(np.concatenate, (left, right)), lengths, np.concatenate(first), symbol, at)


def _equal(words: np.ndarray, a: int, b: int, most: int, step: int) -> int:
    """How many words from a and from b on are equal, at most `most`, going by `step`."""
    done, block = 0, 16
    while done < most:
        n = min(block, most - done)
        x, y = a + step * done, b + step * done
        one = words[x : x + n] if step > 0 else words[x - n + 1 : x + 1][::-1]
        two = words[y : y + n] if step > 0 else words[y - n + 1 : y + 1][::-1]
        differ = one != two
        if differ.any():
            return done + int(differ.argmax())
        done, block = done + n, block * 4
    return most


def _crossing(words: np.ndarray, low: int, cut: int, high: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of the runs within words[low:high] that touch the cut.

    Four repeats leave two of them on one side of the cut, so a run's period is a
    distance at which the words next to the cut come again on that side."""
    for side in (1, -1):
        edge, room = (cut, high - cut) if side > 0 else (cut - 1, cut - low)
        beside = words[low:cut][::-1] if side < 0 else words[cut:high]
        room = min(room, (high - low) // 2)
        periods = np.flatnonzero(beside[1 : room // 2 + 1] == beside[0]) + 1
        for offset in (1, 2, 4, 8, 16, 32):  # most distances fail on the next few words
            if len(periods) < 2 or offset >= len(beside):
                break
            fits = (periods <= offset) | (beside[np.minimum(periods + offset, len(beside) - 1)] == beside[offset])
            periods = periods[fits]
        covered = 0
        for period in periods.tolist():
            if 2 * period <= covered:  # inside a run of a shorter period
                continue
            base = edge if side > 0 else edge - period
            end = base + period + _equal(words, base, base + period, high - base - period, 1)
            start = base - _equal(words, base - 1, base + period - 1, base - low, -1)
            if end - start >= max(SHORTEST, REPEATS * period):
                yield start, end, period
                covered = max(covered, end - cut if side > 0 else cut - start)


def _places(grammar: Grammar, found: dict[int, list[tuple[int, int, int]]]) -> np.ndarray:
    """(start, end, period) of each symbol's runs wherever the symbol occurs."""
    holds = np.zeros(len(grammar.size), bool)
    holds[list(found)] = True
    own = holds.copy()
    for i in np.flatnonzero(grammar.left >= 0).tolist():  # parts come before the whole
        holds[i] |= holds[grammar.left[i]] | holds[grammar.right[i]]
    symbol, at, runs = grammar.roots, grammar.places, []
    while len(symbol):
        symbol, at = symbol[holds[symbol]], at[holds[symbol]]
        here = np.flatnonzero(own[symbol])
        for s in np.unique(symbol[here]).tolist():
            starts = at[here[symbol[here] == s]]
            runs += [np.stack([starts + a, starts + b, np.full(len(starts), p)], axis=1) for a, b, p in found[s]]
        whole = grammar.left[symbol] >= 0
        symbol, at = symbol[whole], at[whole]
        first = grammar.left[symbol]
        symbol, at = np.concatenate([first, grammar.right[symbol]]), np.concatenate([at, at + grammar.size[first]])
    return np.concatenate(runs) if runs else np.empty((0, 3), np.int64)


def _recurring(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, sizes) of the stretches that can hold runs.

    Within a run every two neighbouring words stand together at least three times, so
    rarer pairs part the words of each text into stretches, most of them too short."""
    if len(words) < SHORTEST:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys = (text[:-1] * (words.max() + 1) + words[:-1]) * (words.max() + 1) + words[1:]
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    often = (times[which] >= REPEATS - 1) & (text[1:] == text[:-1])
    edges = np.flatnonzero(np.diff(often, prepend=False, append=False)).reshape(-1, 2)
    sizes = edges[:, 1] - edges[:, 0] + 1
    return edges[sizes >= SHORTEST, 0], sizes[sizes >= SHORTEST]


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs, sorted, in texts that follow each other.

    `words` numbers the words and `text` the text of each; runs never leave a text."""
    places, sizes = _recurring(words, text)
    if not len(places):
        return np.empty((0, 3), np.int64)
    grammar = re_pair(words, places, sizes)
    found = {}
    for symbol in np.flatnonzero(grammar.size >= SHORTEST).tolist():
        at = int(grammar.at[symbol])
        cut = at + int(grammar.size[grammar.left[symbol]])
        if runs := {(a - at, b - at, p) for a, b, p in _crossing(words, at, cut, at + int(grammar.size[symbol]))}:
            found[symbol] = sorted(runs)
    runs = _places(grammar, found)
    if not len(runs):
        return runs
    # A part of a longer run goes on beyond its own symbol; the whole one was found higher up.
    start, end, period = runs.T
    last = len(words) - 1
    grows = (start > 0) & (text[start - 1] == text[start]) & (words[start - 1] == words[start - 1 + period])
    after = np.minimum(end, last)
    grows |= (end <= last) & (text[after] == text[start]) & (words[after] == words[after - period])
    runs = runs[~grows]
    runs = runs[np.lexsort(runs.T[::-1])]
    # Multiples of a period fit the same stretch; the smallest comes first.
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]], pa.DataType]]:
    """(keys, words of each text) of about GROUP_WORDS words at a time."""
    keys, texts, held, kind = [], [], 0, None
    for batch in batches:
        kind = batch.schema.field(0).type
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys.append(key)
            texts.append((text.as_py() or "").encode().split())
            held += len(texts[-1])
            if held >= GROUP_WORDS:
                yield keys, texts, kind
                keys, texts, held = [], [], 0
    if keys:
        yield keys, texts, kind


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, kept_text) of every document.

    Words are what white space (ASCII) separates. A run is a stretch of words whose
    smallest period q fits into it at least four times, that has six words or more and
    that neither neighbouring word extends. `runs` lists each with its start (number
    of its first word, from 0), length and period, by start, then period. `kept_text`
    is the text with one space between words and every run cut to its first q words.

    Null and empty texts have no runs and an empty `kept_text`. Each row is looked at by
    itself: repeated keys stay, nothing is shuffled, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts, id_type in _grouped(batches):
            number = defaultdict(count().__next__)
            sizes = np.array([len(t) for t in texts])
            words = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
            begins = np.concatenate([[0], np.cumsum(sizes)])
            runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 1], -1)
            keep = np.cumsum(dropped)[:-1] == 0
            of = np.searchsorted(begins, runs[:, 0], "right") - 1
            for i in np.unique(of).tolist():
                here = keep[begins[i] : begins[i + 1]]
                texts[i] = [texts[i][j] for j in np.flatnonzero(here).tolist()]
            listed = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - begins[of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                names=["start", "length", "period"],
            )
            ends = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, id_type),
                    pa.ListArray.from_arrays(pa.array(ends), listed),
                    pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
                ],
                names=[key, "runs", "kept_text"],
            )

    kind = docs.schema[key].dataType.simpleString()
    run_type = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, runs {run_type}, kept_text string")
