"""Merging the event collection's export files into a lasting event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.conform import base_name
from clickmart.sources.versioned import VersionedTable

EVENT_KEY = "_id"


def merge_steps(docs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """What merging each export file, one after another, does to the event table.

    `docs` holds the files' conformed documents with file_name and line_no; files
    follow each other by lower-cased base name, then by name. One row per file and
    _id: file_name, _id, step ('inserted', 'updated' or 'unchanged'), row (the
    document of the file's last line with that _id), newest (whether no later file
    has the _id). `current` is the table before the first file."""
    columns = [c for c in docs.columns if c not in ("file_name", "line_no")]
    row = F.struct(*columns)
    keyed = docs.where(F.col(EVENT_KEY).isNotNull())
    seen = keyed.groupBy("file_name", EVENT_KEY).agg(F.max_by(row, "line_no").alias("row"))
    if current is not None:
        known = current.join(keyed.select(EVENT_KEY).distinct(), EVENT_KEY, "left_semi")
        seen = seen.unionByName(known.select(F.lit(None).cast("string").alias("file_name"), EVENT_KEY, row.alias("row")))
    # The table's own row has no file name and comes before all files.
    order = Window.partitionBy(EVENT_KEY).orderBy(base_name(F.col("file_name")), "file_name")
    before = F.lag("row").over(order)
    step = F.when(before.isNull(), "inserted").when(before.eqNullSafe(F.col("row")), "unchanged").otherwise("updated")
    steps = seen.select("*", step.alias("step"), F.lead("file_name").over(order).isNull().alias("newest"))
    return steps.where(F.col("file_name").isNotNull())


def merge_exports(docs: DataFrame, table: VersionedTable, work: str, fresh: bool = False) -> DataFrame:
    """Merges all export files of `docs` into `table`; returns counts per file.

    New documents are added, changed ones replaced, and buckets of the table
    without either keep their files. Documents without an _id never enter. With
    `fresh` the table starts empty; its former version stays readable until the
    merged one is whole. All files are merged in one pass: each _id's documents
    meet once, however many files there are. `work` is a new folder.

    Columns: file_name, inserted, updated, unchanged, without_id."""
    spark = docs.sparkSession
    docs.write.parquet(f"{work}/docs")
    docs = spark.read.schema(docs.schema).parquet(f"{work}/docs")
    merge_steps(docs, None if fresh else table.read()).write.parquet(f"{work}/steps")
    steps = spark.read.parquet(f"{work}/steps")
    if fresh:
        table.commit(steps.where("newest").select("row.*"))
    else:
        changed = steps.groupBy(EVENT_KEY).agg(F.bool_or(F.col("step") != "unchanged").alias("changed")).where("changed")
        table.merge(steps.where("newest").join(changed, EVENT_KEY, "left_semi").select("row.*"))
    kinds = ("inserted", "updated", "unchanged")
    counts = steps.groupBy("file_name").agg(*[F.count_if(F.col("step") == k).alias(k) for k in kinds])
    lines = docs.groupBy("file_name").agg(F.count_if(F.col(EVENT_KEY).isNull()).alias("without_id"))
    return lines.join(counts, "file_name", "left").select(
        "file_name", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds], "without_id"
    )
