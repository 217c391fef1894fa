"""Sharded exports and merged export files. Documents are made up for the test."""

import json

from pyspark.sql import functions as F

from clickmart.operators import exports
from clickmart.sources import lake
from clickmart.sources.versioned import VersionedTable


def test_shards_hold_a_fixed_number_of_rows(spark, tmp_path):
    out = f"{tmp_path}/dataset_export/summary"
    docs = spark.range(2500, numPartitions=7).select("id", F.lit(None).cast("string").alias("none"), F.array().alias("empty"))
    got = lake.write_jsonl_shards(docs, out, f"{tmp_path}/a", rows_per_file=1000)
    assert sorted(map(tuple, got.collect())) == [(f"summary_{i:05d}.jsonl", n) for i, n in enumerate((1000, 1000, 500))]
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert sorted(d["id"] for d in lines) == list(range(2500))
    assert all(d == {"id": d["id"], "none": None, "empty": []} for d in lines)
    # A smaller export leaves nothing of the one before, and an empty one no file.
    got = lake.write_jsonl_shards(docs.limit(3), out, f"{tmp_path}/b", rows_per_file=3)
    assert [tuple(r) for r in got.collect()] == [("summary_00000.jsonl", 3)]
    assert sorted(p.name for p in (tmp_path / "dataset_export/summary").glob("[!._]*")) == ["summary_00000.jsonl"]
    assert lake.write_jsonl_shards(docs.limit(0), out, f"{tmp_path}/c").collect() == []
    assert not list((tmp_path / "dataset_export/summary").glob("[!._]*"))


def test_numbering_and_sharding_sort_no_rows(spark, tmp_path):
    spark.range(50, numPartitions=3).write.parquet(f"{tmp_path}/rows")
    rows = lake.numbered(spark, f"{tmp_path}/rows")
    assert sorted(r.n for r in rows.collect()) == list(range(50))
    assert "Sort" not in rows._jdf.queryExecution().executedPlan().toString()
    before = spark.conf.get(lake.WRITERS)
    # More shards than a task writes side by side.
    got = lake.write_jsonl_shards(spark.range(450), f"{tmp_path}/out", f"{tmp_path}/work", rows_per_file=1)
    assert sorted(map(tuple, got.collect())) == [(f"summary_{i:05d}.jsonl", 1) for i in range(450)]
    assert spark.conf.get(lake.WRITERS) == before


SCHEMA = "file_name string, line_no bigint, _id string, price string, tags array<string>"
FILES = [
    ("x/Summary_1.jsonl", 1, "a", "1", ["t"]),
    ("x/Summary_1.jsonl", 2, "a", "2", ["t"]),
    ("x/Summary_1.jsonl", 3, "b", None, []),
    ("x/Summary_1.jsonl", 4, None, "9", []),
    ("a/summary_2.jsonl", 1, "a", "2", ["t"]),
    ("a/summary_2.jsonl", 2, "b", None, ["u"]),
    ("a/summary_2.jsonl", 3, "c", "3", None),
    ("summary_3.jsonl", 1, None, None, None),
]


def test_export_files_merge_one_after_another(spark, tmp_path):
    docs = spark.createDataFrame(FILES, SCHEMA)
    table = VersionedTable(spark, f"{tmp_path}/events", exports.EVENT_KEY)
    want = [("a/summary_2.jsonl", 1, 1, 1, 0), ("summary_3.jsonl", 0, 0, 0, 1), ("x/Summary_1.jsonl", 2, 0, 0, 1)]
    held = [("a", "2", ["t"]), ("b", None, ["u"]), ("c", "3", None)]

    def merged(docs, run, fresh=False):
        return sorted(map(tuple, exports.merge_exports(docs, table, f"{tmp_path}/{run}", fresh).collect()))

    assert merged(docs, 1, fresh=True) == want
    assert sorted(map(tuple, table.read().collect())) == held
    # The last file once more changes nothing and writes nothing.
    version, last = table.parts()[0].version, docs.where("file_name = 'a/summary_2.jsonl'")
    assert merged(last, 2) == [("a/summary_2.jsonl", 0, 0, 3, 0)]
    assert table.parts()[0].version == version
    # File by file comes to the same as all at once.
    other = VersionedTable(spark, f"{tmp_path}/other", exports.EVENT_KEY)
    counts = []
    for i, name in enumerate(["x/Summary_1.jsonl", "a/summary_2.jsonl", "summary_3.jsonl"]):
        one = docs.where(F.col("file_name") == name)
        counts += map(tuple, exports.merge_exports(one, other, f"{tmp_path}/o{i}").collect())
    assert sorted(counts) == want and sorted(map(tuple, other.read().collect())) == held
    assert merged(docs, 3, fresh=True) == want
