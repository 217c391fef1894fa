"""Lasting tables: replaced, appended to and merged into, read by a second session."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickmart.sources.versioned import VersionedTable


def rows(df):
    return sorted(map(tuple, df.collect()))


def files(table):
    """Every data file of the current version, with when it was written."""
    return {f: f.stat().st_mtime_ns for p in table.parts() for f in Path(p.path).glob("*.parquet")}


def test_a_merge_leaves_untouched_buckets_alone(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", key="k", buckets=8)
    start = spark.range(200).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table.commit(start)
    before = files(table)
    assert table.rows_written == 200 and len(before) == 8
    delta = spark.createDataFrame([(7, "new"), (7, "twice"), (None, "no key")], "k bigint, v string")
    merged = table.merge(delta)
    want = sorted([(k, "old") for k in range(200) if k != 7] + [(7, "new"), (7, "twice")])
    assert rows(merged.where("k is not null")) == want
    assert rows(merged.where("k is null")) == [(None, "no key")]
    touched = {r[0] for r in delta.select(F.expr("cast(pmod(xxhash64(k), 8) as int)")).collect()}
    same = {f for f, t in files(table).items() if before.get(f) == t}
    assert len(touched) < 8 and len(same) == 8 - len(touched)
    # Readers that opened the former version still can read it.
    assert all(f.exists() for f in before)
    # Later merges keep the number of buckets that the table was made with.
    assert VersionedTable(spark, f"{tmp_path}/t", key="k").merge(delta.where("k = 7")).count() == 202


def test_an_empty_merge_writes_nothing(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", key="k")
    empty = spark.createDataFrame([], "k int, v string")
    assert table.merge(empty).schema == empty.schema and table.read().count() == 0
    table.merge(spark.createDataFrame([(1, "a")], empty.schema))
    version = table.parts()[0].version
    assert rows(table.merge(empty)) == [(1, "a")] and table.parts()[0].version == version


def test_a_second_session_reads_the_table_and_a_failed_run_leaves_it(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    assert table.read() is None
    table.commit(spark.range(3))
    table.append(spark.range(3, 5))
    assert table.rows_written == 2
    failing = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id"))
    with pytest.raises(Exception, match="broken"):
        table.commit(failing)
    other = VersionedTable(spark.newSession(), f"{tmp_path}/t")
    assert rows(other.read()) == [(i,) for i in range(5)]
    other.commit(spark.range(1))
    assert rows(table.read()) == [(0,)]
