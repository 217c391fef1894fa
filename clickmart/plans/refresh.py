"""A full refresh from a raw JSON dump.

Conform and load the event documents (quarantining lines that break the
schema), geolocate their addresses, extract crawled products, rebuild staging
and marts, and run the key tests. Every stage writes its table under the run
folder and the next stage reads it back, so a lost executor costs only the
stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import conform
from clickmart.plans.warehouse import STAGING_MODELS, MART_MODELS, Warehouse
from clickmart.sources import tables


def usable_checkout(events: DataFrame) -> F.Column:
    """False for checkout rows whose store id is not integer text, whose
    order id is not a number, or whose local time does not parse."""
    from clickmart import config
    from clickmart.functions.dates import LOCAL_TIME_FORMAT
    from clickmart.functions.ids import INTEGER_TEXT

    store_ok = F.col("store_id").isNull() | F.col("store_id").rlike(INTEGER_TEXT)
    order_ok = F.col("order_id").isNull() | F.col("order_id").try_cast("double").isNotNull()
    time_ok = F.col("local_time").isNull() | F.try_to_timestamp(
        F.col("local_time"), F.lit(LOCAL_TIME_FORMAT)
    ).isNotNull()
    return (F.col("collection") != config.CHECKOUT) | F.col("collection").isNull() | (store_ok & order_ok & time_ok)


def refresh_from_raw_docs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Runs the refresh and returns one row per stage or model with its rows
    and, for the key tests, the failures. Event lines are conformed leniently,
    as the exporter does; lines that are not JSON objects are quarantined."""
    lines = (
        conform.event_file_lines(tables.event_docs(spark, root))
        .select("file_name", "line_no", "doc", "is_object")
        .dropDuplicates(["file_name", "line_no"])
    )
    lines.write.mode("overwrite").parquet(f"{out}/_lines")
    lines = spark.read.parquet(f"{out}/_lines")
    conform.conform_documents(lines.where(F.col("is_object"))).write.mode("overwrite").parquet(f"{out}/_loaded")
    loaded = spark.read.parquet(f"{out}/_loaded")
    # Checkout rows whose ids or local time the sales models cannot read would
    # stop the whole build; they go to quarantine with the lines that are not
    # JSON objects.
    usable = usable_checkout(loaded)
    loaded.where(usable).write.mode("overwrite").parquet(f"{out}/events_raw")
    lines.where(~F.col("is_object")).select("file_name", "line_no", F.lit("not_object").alias("reason"), "doc").unionByName(
        loaded.where(~usable).select(
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("long").alias("line_no"),
            F.lit("unusable_checkout").alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in loaded.columns])).alias("doc"),
        )
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    events = spark.read.parquet(f"{out}/events_raw")

    wh = Warehouse(spark, root, events_override=events)
    wh.ip_locations.write.mode("overwrite").parquet(f"{out}/ip_locations")
    wh.__dict__["ip_locations"] = spark.read.parquet(f"{out}/ip_locations")
    wh.crawl_product.write.mode("overwrite").parquet(f"{out}/crawl_product")
    wh.__dict__["crawl_product"] = spark.read.parquet(f"{out}/crawl_product")

    published = wh.publish(f"{out}/marts")
    wh.key_tests().write.mode("overwrite").parquet(f"{out}/key_tests")
    tests = spark.read.parquet(f"{out}/key_tests")

    def size(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("step"), F.col("rows").cast("long"), F.lit(None).cast("long").alias("failures")
        )

    parts = [
        size("events_raw", events),
        size("quarantine", spark.read.parquet(f"{out}/quarantine")),
        size("ip_locations", wh.ip_locations),
        size("crawl_product", wh.crawl_product),
    ]
    parts += [size(m, published[m]) for m in STAGING_MODELS + MART_MODELS]
    parts.append(
        tests.agg(F.count(F.lit(1)).alias("rows"), F.sum("failures").alias("failures")).select(
            F.lit("key_tests").alias("step"), F.col("rows").cast("long"), F.col("failures").cast("long")
        )
    )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
