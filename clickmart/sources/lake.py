"""Lake outputs: partitioned Parquet, headed CSV and sharded JSON lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import dates
from clickmart.session import new_run_dir


# Lets Spark delete a query's shuffle files as soon as the query has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Lets a task write this many partitions side by side, without sorting its rows first.
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
TYPE_AND_DAY = ("collection", "event_date")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` to a fresh folder of the shared work folder and reads it back.

    This cuts lineage in a way that survives lost executors, keeps costly steps
    from running twice, and lets the planner see real sizes. The step's shuffle
    files are not needed after it and go at once.
    """
    return _stored_at(df, new_run_dir(df.sparkSession, name))


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores steps as `stored` does, but only until the block ends."""
    folder = new_run_dir(spark, name)
    steps = count()
    try:
        yield lambda df: _stored_at(df, f"{folder}/{next(steps)}")
    finally:
        fs, path = _files(spark, folder)
        fs.delete(path(folder), True)


def _stored_at(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def by_type_and_day(events: DataFrame) -> DataFrame:
    """Each event once, laid out for a table partitioned by type and UTC day.

    Rows of a partition meet in few tasks; a busy day of one type is shared out. A
    folder can't be named '', so that type is written as '=', and a type that starts
    with '=' gets another one before it."""
    kind = F.col("collection")
    named = F.when((kind == "") | kind.startswith("="), F.concat(F.lit("="), kind)).otherwise(kind)
    return (
        events.dropDuplicates(["_id"])
        .withColumn("event_date", dates.utc_date(F.col("time_stamp")))
        .withColumn("collection", named)
        .hint("rebalance", *TYPE_AND_DAY)
    )


def read_by_type_and_day(written: DataFrame) -> DataFrame:
    """The events of such a table with their own types; filters on type and day still prune files."""
    kind = F.col("collection")
    return written.withColumn("collection", F.when(kind.startswith("="), F.substr(kind, F.lit(2))).otherwise(kind))


def partition_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(*TYPE_AND_DAY).agg(F.count_distinct("_id").alias("rows"))


def write_headed_csv(df: DataFrame, out: str) -> None:
    """Overwrites a headed CSV: empty text stays empty, quotes are doubled,
    and white space is kept."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed CSV with every value as text; empty cells are ''."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.fillna("")


def numbered(spark: SparkSession, written: str) -> DataFrame:
    """The rows that Spark wrote to one folder with their number (column `n`), from 0
    and without gaps, in the order of its part files.

    A row's number is its place in its part file plus the rows of the files before, so
    only the files' sizes come together in one place and no row is moved."""
    rows = spark.read.parquet(written).select("*", "_metadata.file_name", "_metadata.row_index")
    sizes = sorted(rows.groupBy("file_name").count().collect(), key=lambda r: (len(r.file_name), r.file_name))
    before = [0, *accumulate(r["count"] for r in sizes)]
    offsets = [(r.file_name, start) for r, start in zip(sizes, before)]
    starts = spark.createDataFrame(offsets, "file_name string, start bigint")
    return rows.join(F.broadcast(starts), "file_name").withColumn("n", F.col("start") + F.col("row_index")).drop(*starts.columns, "row_index")


def write_jsonl_shards(df: DataFrame, out: str, work: str, rows_per_file: int = 1_000_000, stem: str = "summary") -> DataFrame:
    """Replaces `out` by JSON-lines files named <stem>_00000.jsonl and so on.

    Each file holds `rows_per_file` rows, the last one the rest, as one object a
    line with all fields: nulls are written out. Without rows there is no file.
    `work` is a new folder for rows on their way. Returns (file_name, docs) per file,
    counted in the files."""
    spark = df.sparkSession
    df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")).write.parquet(work)
    shards = numbered(spark, work).select("value", F.floor(F.col("n") / rows_per_file).alias("shard"))
    # One task writes a whole shard, row by row as they arrive.
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, "100")
    try:
        shards.repartition("shard").write.mode("overwrite").partitionBy("shard").text(out)
    finally:
        spark.conf.set(WRITERS, before)
    # Spark names part files itself; the files get their names where they lie.
    fs, path = _files(spark, out)
    parts = fs.globStatus(path(f"{out}/shard=*/part-*"))
    for part in parts:
        folder = part.getPath().getParent()
        number = int(folder.getName().removeprefix("shard="))
        if not fs.rename(part.getPath(), path(f"{out}/{stem}_{number:05d}.jsonl")):
            raise OSError(f"{part.getPath()} could not be renamed")
        fs.delete(folder, True)
    if not len(parts):
        return spark.createDataFrame([], "file_name string, docs bigint")
    lines = spark.read.text(f"{out}/{stem}_*.jsonl").select("_metadata.file_name")
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("docs"))


def _files(spark: SparkSession, path: str):
    """The file system that holds `path`, and the class of its paths."""
    as_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), as_path


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None if there is no such path.

    Any other failure to read is raised, so a passing fault never looks like a
    table that does not exist yet."""
    fs, as_path = _files(spark, path)
    if not fs.exists(as_path(path)):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
