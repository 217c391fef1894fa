"""Tables with a lasting place, replaced, appended to or merged into as a whole.

Parquet files cannot be changed in place. So each write adds new files and then
one entry to the table's log that says which files the table now consists of.
Readers follow the latest entry: they see a write whole or not at all, and a
failed run leaves the table as it was.

With a key, the rows lie in buckets by the key's hash, and a merge writes only
the buckets that it changes. One table takes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.sources.lake import read_if_present

# One row per part of each version; a version without rows has one without a path.
LOG = (
    "version string, committed_at timestamp_ntz, rows_written bigint, schema string,"
    " buckets int, bucket int, path string"
)


def merge_upsert(target: DataFrame, delta: DataFrame, key: str = "SK_Fact_Sales") -> DataFrame:
    """Target rows whose key matches no delta row, plus every delta row.

    All target rows sharing a key with the delta are replaced by the delta's
    rows with that key; null keys never match, so they are always inserted;
    nothing is deleted.
    """
    delta_keys = delta.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(delta_keys, key, "left_anti")
    return kept.select(*target.columns).unionByName(delta.select(*target.columns))


class VersionedTable:
    """The table under the folder `root`, in `buckets` buckets by `key` if it has one,
    else partitioned by the columns `partitions` if there are any.

    `rows_written` is how many rows the last write of this object put into files,
    counted while they were written."""

    def __init__(self, spark: SparkSession, root: str, key: str | None = None, buckets: int = 32, partitions: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets
        self.partitions = partitions
        self.rows_written = 0

    def parts(self) -> list[Row]:
        """The log's rows for the current version: one per folder that holds rows of the table."""
        log = read_if_present(self.spark, f"{self.root}/_current", LOG)
        if log is None:
            return []
        latest = log.orderBy(F.desc("committed_at"), F.desc("version")).select("version").limit(1)
        return log.join(latest, "version").collect()

    def read(self) -> DataFrame | None:
        """The current version; None before the first write."""
        parts = self.parts()
        return self._rows(parts, parts) if parts else None

    def commit(self, df: DataFrame) -> DataFrame:
        """Replaces the table by `df`."""
        return self._switch([], df, self.buckets)

    def append(self, df: DataFrame) -> DataFrame:
        """Adds the rows of `df` to the table."""
        parts = self.parts()
        return self._switch(parts, df, parts[0].buckets if parts else self.buckets)

    def merge(self, delta: DataFrame) -> DataFrame:
        """Puts the rows of `delta` in place of those with the same key, and adds the others.

        All rows with a key go together, and null keys are always added. Buckets that no
        row of `delta` falls into keep their files; without any row nothing is written."""
        parts = self.parts()
        if not parts:
            return self.commit(delta)
        buckets = parts[0].buckets
        staged = f"{self.root}/_delta/{uuid.uuid4().hex}"
        bucket = self._bucket(buckets)
        delta.write.parquet(staged)
        delta = self.spark.read.schema(delta.schema).parquet(staged)
        touched = {r[0] for r in delta.select(bucket).distinct().collect()}
        if not touched:
            return self._rows(parts, parts)
        old = self._rows(parts, [p for p in parts if p.bucket in touched])
        kept = [p for p in parts if p.bucket not in touched]
        return self._switch(kept, merge_upsert(old, delta, self.key), buckets)

    def _bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int")

    def _rows(self, version: list[Row], parts: list[Row]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(version[0].schema))
        paths = [p.path for p in parts if p.path]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        return rows.select(*schema.names) if self.partitions else rows  # partition columns are read last

    def _switch(self, kept: list[Row], df: DataFrame, buckets: int) -> DataFrame:
        """Writes `df` to new files and makes these and the kept parts the current version."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path, counted = f"{self.root}/v={version}", Observation()
        rows = F.count(F.lit(1)).alias("rows")
        if self.key:
            # Rows of a bucket meet in few tasks; one with very many rows is shared out.
            placed = df.withColumn("_bucket", self._bucket(buckets)).hint("rebalance", "_bucket")
            placed.observe(counted, rows).write.partitionBy("_bucket").parquet(path)
            written = read_if_present(self.spark, path) if counted.get["rows"] else None
            found = [] if written is None else written.select("_bucket").distinct().collect()
            new = [(b, f"{path}/_bucket={b}") for (b,) in found]
        else:
            df.observe(counted, rows).write.partitionBy(*self.partitions).parquet(path)
            new = [(None, path)]
        self.rows_written = counted.get["rows"]
        parts = [(p.bucket, p.path) for p in kept if p.path] + new
        entry = (version, now, self.rows_written, df.schema.json(), buckets)
        log = [(*entry, *part) for part in parts or [(None, None)]]
        self.spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_current")
        current = [Row(schema=df.schema.json(), bucket=b, path=p) for b, p in parts] or [Row(schema=df.schema.json(), bucket=None, path=None)]
        return self._rows(current, current)
