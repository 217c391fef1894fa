"""Shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a key's hash. All documents
start in one bucket; a bucket over the byte limit splits on its next bit, and
only such buckets do, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.sources.lake import stored


STEP = 12
BITS = 63


def _prefix(hashed: Column, depth: Column) -> Column:
    """The first `depth` of the hash's bits, as a number."""
    return F.call_function("shiftright", hashed, (F.lit(BITS) - depth).cast("int"))


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """(depth, prefix, n_docs, n_bytes) of every shard, from rows (hash, size).

    Sizes are summed for `STEP` more bits at a time, at first for all rows and
    then only for those in buckets that are still too large, so the number of
    sums follows the number of shards and not the number of documents.
    """
    shards, depth, rest = None, 0, sizes
    while True:
        finer = min(depth + STEP, BITS)
        cells = rest.groupBy(_prefix(F.col("hash"), F.lit(finer)).alias("cell")).agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("n_bytes")
        )
        levels = (
            cells.select("*", F.explode(F.sequence(F.lit(depth), F.lit(finer))).alias("depth"))
            .withColumn("prefix", F.call_function("shiftright", "cell", (F.lit(finer) - F.col("depth")).cast("int")))
            .groupBy("depth", "prefix")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_bytes").alias("n_bytes"))
        )
        levels = stored(levels, "shards")
        small = (F.col("n_bytes") <= limit) | (F.col("depth") == BITS)
        # A bucket exists if the bucket it was split from was too large.
        parents = levels.where(~small).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent")
        )
        found = levels.where(small).withColumn("parent", F.call_function("shiftright", "prefix", F.lit(1)))
        ends = found.join(parents, ["depth", "parent"], "left_semi").drop("parent")
        if depth == 0:
            ends = ends.union(found.where("depth = 0").drop("parent"))
        shards = ends if shards is None else shards.union(ends)
        over = levels.where(~small & (F.col("depth") == finer)).select(F.col("prefix").alias("cell"))
        if finer == BITS or over.isEmpty():
            return shards
        rest = rest.withColumn("cell", _prefix(F.col("hash"), F.lit(finer))).join(over, "cell", "left_semi").drop("cell")
        depth = finer


def assign_shards(docs: DataFrame, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, shard, shard_docs, shard_bytes) of every row of `docs`.

    `shard` spells the hash bits that all its keys share ('' if everything fits
    one shard). n_bytes is the text's size in UTF-8, 0 for a null. A shard's
    texts sum to at most `limit` bytes; only a key whose own rows exceed the
    limit has a larger shard, to itself. Rows of one key share a shard, a null
    key counting as one more.
    """
    sizes = stored(
        docs.select(
            key,
            F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("size"),
            F.call_function("shiftrightunsigned", F.xxhash64(key), F.lit(1)).alias("hash"),
        ),
        "shards",
    )
    shards = stored(directory(sizes.select("hash", "size"), limit), "shards")
    depths = [r.depth for r in shards.select("depth").distinct().collect()] or [0]
    # A hash has one prefix among the shards: try each depth that occurs.
    tried = sizes.select(
        "*",
        F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("hash"), F.lit(d)).alias("prefix")) for d in sorted(depths)])).alias("at"),
    ).select(key, "size", "at.depth", "at.prefix")
    bits = F.when(F.col("depth") == 0, "").otherwise(
        F.expr("right(lpad(bin(prefix), 64, '0'), depth)")
    )
    return tried.join(shards, ["depth", "prefix"]).select(
        key,
        F.col("size").alias("n_bytes"),
        bits.alias("shard"),
        F.col("n_docs").alias("shard_docs"),
        F.col("n_bytes").alias("shard_bytes"),
    )


def write_shards(docs: DataFrame, path: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes `docs` as one folder per shard under `path` and returns the assignment.

    The folders are named shard=<bits>, with 'all' for the only shard.
    """
    shards = stored(assign_shards(docs, limit, key, text), "shards")
    names = shards.select(
        F.col(key).alias("_shard_key"), F.when(F.col("shard") == "", "all").otherwise(F.concat(F.lit("b"), "shard")).alias("shard")
    ).distinct()
    rows = docs.drop("shard").join(names, F.col(key).eqNullSafe(F.col("_shard_key"))).drop("_shard_key")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
    return shards
