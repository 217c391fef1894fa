"""Text quality scores: kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel, so the fit needs only
sums over rows: each task adds up its part of the normal equations. Isotonic
regression then turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.common import held_out, summed
from clickmart.sources.lake import stored

FEATURES = 256
RIDGE = 1e-3
BINS = 2000

_CLASS = np.full(256, 6)  # control and other ASCII symbols
for _i, _chars in enumerate((b" \t\r\x0b\x0c", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"-!?()")):
    _CLASS[list(_chars)] = _i
_CLASS[128:192], _CLASS[192:] = 7, 8


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; a null or empty text gives zeros."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * 20
    octets = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    kinds = np.bincount(_CLASS, octets, minlength=9) / len(raw)
    p = octets[octets > 0] / len(raw)
    lines = raw.split(b"\n")
    n, distinct = len(words), set(words)
    ends = octets[[33, 46, 63]]
    return [
        np.log1p(n),
        len(raw) / n,
        np.log(len(distinct)) / np.log(n + 1),
        len(set(lines)) / len(lines),
        np.log1p(len(raw) / len(lines)),
        -(p * np.log(p)).sum(),
        *kinds,
        ends[0] / n,
        ends[1] / n,
        octets[124] / n,
        octets[[35, 36, 37, 38, 42]].sum() / n,
        max(map(len, distinct)) ** 0.5,
    ]


@dataclass
class Model:
    """A fitted scorer; small enough to travel with every task."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        z = np.cos(x @ self.waves + self.shift) * np.sqrt(2 / len(self.shift))
        return np.concatenate([z, np.ones((len(z), 1))], axis=1)

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), self.knots, self.chances)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to `values` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, u, n), (b, w2, m) = blocks[-2:]
            blocks[-2:] = [[(a * u + b * w2) / (u + w2), u + w2, n + m]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def document_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, stats) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=[key, "stats"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, stats array<double>")


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of `part(stats, label)` over all rows, added up per task first."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                got = part(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = got if total is None else total + got
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    return summed(rows.select("stats", "label").mapInArrow(first, "total binary"))


def fit(labelled: DataFrame, seed: int = 11) -> Model | None:
    """Fits a scorer to rows (stats, label, calibrate), all of them; None without rows.

    Rows marked `calibrate` are kept from the ridge fit and used for the
    probabilities alone."""
    labelled = labelled.select("stats", F.col("label").cast("double").alias("label"), "calibrate")
    moments = _summed(labelled, lambda x, y: np.stack([np.ones(x.shape[1]) * len(x), x.sum(0), (x * x).sum(0)]).ravel())
    if moments is None:
        return None
    n, total, squares = moments.reshape(3, -1)
    mean = total / n
    scale = np.sqrt(np.maximum(squares / n - mean**2, 1e-12))
    rng = np.random.default_rng(seed)
    waves = rng.standard_normal((len(mean), FEATURES)) / np.sqrt(len(mean))
    model = Model(mean, scale, waves, rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(0), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([z.T @ z, (z.T @ y)[:, None]], axis=1).ravel()

    sums = _summed(labelled.where(~F.col("calibrate")), equations)
    if sums is None:
        sums = _summed(labelled, equations)
    sums = sums.reshape(FEATURES + 1, FEATURES + 2)
    gram = sums[:, :-1] + RIDGE * max(1.0, sums[-1, -2]) * np.eye(FEATURES + 1) / FEATURES
    model.weights = np.linalg.solve(gram, sums[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.ridge(x) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.stack([np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)]).astype(float).ravel()

    counts = _summed(labelled.where("calibrate"), histogram)
    if counts is None:
        counts = _summed(labelled, histogram)
    rows, good = counts.reshape(2, BINS)
    some = np.flatnonzero(rows)
    model.knots = (some + 0.5) / BINS * 2 - 0.5
    # One more row of each label keeps every chance off 0 and 1.
    share = good.sum() / rows.sum()
    model.chances = isotonic((good[some] + share * 0.5) / (rows[some] + 0.5), rows[some] + 0.5)
    return model


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    threshold: float = 0.3,
    folds: int = 5,
) -> DataFrame:
    """(key, held_out, score, predicted) of every row of `docs`.

    score is the chance, from 0 to 1, that the text's label is 1; predicted is
    1 from `threshold` on. Labels come from `labels` (key, label); those of rows
    whose key falls into the held-out fold are never read, nor are null labels.
    Only the text enters a score. Null and empty texts are scored like any
    other. Without any label every score is 0.5.
    """
    stats = stored(document_statistics(docs, key, text), "quality")
    known = labels.where(F.col(label).isNotNull() & ~held_out(key, folds)).select(F.col(key).alias("_key"), F.col(label).alias("label"))
    labelled = stored(
        stats.join(known, F.col(key) == F.col("_key")).select(
            "stats", "label", (F.pmod(F.xxhash64("_key"), F.lit(4)) == 0).alias("calibrate")
        ),
        "quality",
    )
    model = fit(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            scores = model.score(_matrix(batch.column(1))) if model and n else np.full(n, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return stats.mapInArrow(run, f"`{key}` {kind}, score double").select(
        key, held_out(key, folds).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def of_good_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` that are not rejected, all columns kept."""
    rejected = quality_scores(docs, labels, key, text).where("predicted = 0").select(key)
    return docs.join(rejected, key, "left_anti")
