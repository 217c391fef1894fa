"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Every vector is projected on many random lines. Two vectors collide on a line
if their projections lie in a window around each other; similar vectors collide
on most lines, others on few, so only pairs with enough collisions are
compared exactly. Counting for all pairs would grow with the square of the
table, so pairs are counted only where both lie on the same side of every line
of some band of lines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.identities import smallest_reachable
from clickmart.sources.lake import stored


LINES = 32
MISS = 1e-4
BLOCK = 1024
PER_BUCKET = 48


def least_collisions(lines: int, chance: float, miss: float) -> int:
    """The largest count that a pair colliding with `chance` per line falls below at most `miss` of the time."""
    below = 0.0
    for n in range(lines + 1):
        below += math.comb(lines, n) * chance**n * (1 - chance) ** (lines - n)
        if below > miss:
            return n
    return lines


def band_plan(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """(lines in a band, bands) so that a bucket holds some `PER_BUCKET` unrelated
    vectors and a pair at `min_cosine` shares one with probability `recall`."""
    width = max(4, round(math.log2(max(rows, 1) / PER_BUCKET))) if rows > PER_BUCKET else 4
    same_side = (1 - math.acos(min_cosine) / math.pi) ** width
    return width, math.ceil(math.log(1 - recall) / math.log(1 - same_side))


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of n nodes over links a-b."""
    root = np.arange(n)
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            return root


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted batches as one table for each run of equal values in the first `keys` columns."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], axis=1)
        cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
        table = pa.Table.from_batches([batch])
        for start, end in zip([0, *cuts], [*cuts, len(marks)], strict=True):
            if last is not None and tuple(marks[start]) != last:
                yield pa.concat_tables(held)
                held = []
            last = tuple(marks[start])
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def _links(cells: DataFrame, min_cosine: float, size: int, seed: int) -> DataFrame:
    """(id, links, root) for each cell and vector with a link in it."""
    spread = math.sqrt(2 - 2 * min_cosine)
    lines = np.random.default_rng([seed, 1]).standard_normal((size, LINES))
    enough = least_collisions(LINES, math.erf(1 / math.sqrt(2)), MISS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, 4):
            cell = cell.sort_by("id").combine_chunks()
            n, band = len(cell), cell["band"][0].as_py()
            first, second = cell["one"][0].as_py(), cell["two"][0].as_py()
            ids, copies, block = (cell[c].to_numpy() for c in ("id", "copies", "block"))
            x = np.frombuffer(b"".join(cell["vector"].to_pylist()), np.float64).reshape(n, -1)
            codes = np.frombuffer(b"".join(cell["codes"].to_pylist()), np.int64).reshape(n, -1)
            at, left, right = x @ lines, [], []
            for i in range(0, n, 64):
                hits = np.zeros((min(64, n - i), n), np.uint8)
                for k in range(LINES):  # each line's window around every query
                    hits += np.abs(at[i : i + 64, k, None] - at[None, :, k]) <= spread
                near = (hits >= enough) & (x[i : i + 64] @ x.T >= min_cosine)
                a, b = np.nonzero(near)
                a += i
                # A pair counts in the first band where it meets, and once in its cell.
                new = (a < b) & ((block[a] != block[b]) | (first == second))
                a, b = a[new], b[new]
                new = ~(codes[a, :band] == codes[b, :band]).any(axis=1)
                left.append(a[new])
                right.append(b[new])
            a, b = np.concatenate(left), np.concatenate(right)
            if len(a):
                links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[_components(n, a, b)[some]])],
                    names=["id", "links", "root"],
                )

    return cells.mapInArrow(run, "id bigint, links bigint, root bigint")


def near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    column: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = 0.999,
    seed: int = 7,
) -> DataFrame:
    """(key, n_links, component_id, kept) of every row of `vectors`.

    Rows link if their cosine, in double precision, is at least `min_cosine`.
    n_links counts the other rows linked directly, component_id is the smallest
    key that links lead to, the row's own included, and kept marks the row that
    carries it. Vectors that are null, zero, of another length than the table's
    most common one, or hold null or non-finite numbers link with nothing. Keys
    must be whole numbers. Other columns are not read.

    No pair below `min_cosine` is linked. A pair exactly at it is found with a
    probability of about `recall`, closer ones more often. Equal vectors are
    merged first and count by their number. A crowded bucket is compared block
    by block, so no task holds more than two blocks at a time.
    """
    spark = vectors.sparkSession
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    length = F.aggregate(column, F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double"))
    sound = vectors.where(F.col(column).isNotNull() & finite).where(length > 0).select(key, column)
    common = sound.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = common.n if common else 1
    sound = sound.where(F.size(column) == size)
    classes = stored(
        sound.groupBy(column).agg(F.min(key).cast("bigint").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    width, bands = band_plan(classes.count(), min_cosine, recall)
    planes = np.random.default_rng([seed, 0]).standard_normal((size, width * bands))
    powers = 1 << np.arange(width, dtype=np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            codes = (x @ planes > 0).reshape(len(x), bands, width) @ powers
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([v.tobytes() for v in x]), pa.array([c.tobytes() for c in codes]), pa.array(codes.tolist(), pa.list_(pa.int64()))],
                names=["id", "copies", "vector", "codes", "buckets"],
            )

    coded = stored(
        classes.select(column, "id", "copies").mapInArrow(
            project, "id bigint, copies bigint, vector binary, codes binary, buckets array<bigint>"
        ),
        "vectors",
    )
    crowded = (
        coded.select(F.posexplode("buckets").alias("band", "bucket")).groupBy("band", "bucket").count()
        .where(F.col("count") > BLOCK)
        .select("band", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.hash("id"), F.coalesce("blocks", F.lit(1)))
    placed = (
        coded.select("id", "copies", "vector", "codes", F.posexplode("buckets").alias("band", "bucket"))
        .join(stored(crowded, "vectors"), ["band", "bucket"], "left")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    )
    keys = ["band", "bucket", "one", "two"]
    cells = placed.select(
        "band", "bucket", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"),
        "id", "copies", "block", "vector", "codes",
    ).repartition(*keys).sortWithinPartitions(*keys)
    links = stored(_links(cells, min_cosine, size, seed), "vectors")
    roots = smallest_reachable(links, "id", "root")
    found = (
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select(
            column,
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
    )
    members = sound.join(found, column).select(key, "n_links", "component_id")
    alone = vectors.select(key).join(members.select(key), key, "left_anti").select(
        key, F.lit(0).cast("bigint").alias("n_links"), F.col(key).cast("bigint").alias("component_id")
    )
    return members.union(alone).withColumn("kept", F.col(key) == F.col("component_id"))
