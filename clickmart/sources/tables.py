"""The shop's raw tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table `name` (`<root>/<name>.parquet`)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


def event_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_docs")


def ip_ranges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ip_ranges")


def fx_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_rates")


def fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_pages")


def file_notices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_notices")


def handoff_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "handoff_csv")
