"""Incremental fact loads: a high-water mark on local time and a merge on the
surrogate key into a lasting table."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import config
from clickmart.sources.versioned import VersionedTable, merge_upsert


def high_water_mark(target: DataFrame, column: str = "local_time", default: _dt.datetime = config.EPOCH_MARK) -> F.Column:
    """The largest value of `column` in the target as a scalar subquery, or
    the default when the target is empty."""
    return target.agg(
        F.coalesce(F.max(column), F.lit(default).cast("timestamp_ntz"))
    ).scalar()


def new_since_mark(
    candidates: DataFrame, target: DataFrame, column: str = "local_time", lookback_days: int = 0
) -> DataFrame:
    """Candidate rows strictly after the target's mark, set back by `lookback_days`; null times never pass."""
    mark = high_water_mark(target, column) - F.make_dt_interval(F.lit(lookback_days))
    return candidates.where(F.col(column) > mark)


FACT_KEY = "SK_Fact_Sales"


def incremental_run(table: VersionedTable, candidates: DataFrame, lookback_days: int = 0) -> DataFrame:
    """One incremental run: candidates after the current mark are merged into the
    table on its key. The first run has no mark and takes every candidate, those
    without a local time included.

    A lookback also takes candidates from that many days before the mark, for orders
    that came late. Those without a key are then added once more."""
    current = table.read()
    if current is None:
        return table.commit(candidates)
    return table.merge(new_since_mark(candidates, current, lookback_days=lookback_days))


def facts_around(spark: SparkSession, root: str, split_epoch: int) -> tuple[DataFrame, DataFrame]:
    """The full fact from the events before the split, and from all events."""
    from clickmart.plans.warehouse import Warehouse
    from clickmart.sources import tables

    seen = tables.shop_events(spark, root).where(F.col("time_stamp") < split_epoch)
    return Warehouse(spark, root, events_override=seen).fact_sales_order, Warehouse(spark, root).fact_sales_order


def two_run_fact(
    spark: SparkSession, root: str, out: str, split_epoch: int = config.INCREMENTAL_SPLIT_EPOCH, lookback_days: int = 0
) -> DataFrame:
    """Run 1 builds the fact from events before the split; run 2 rebuilds
    the dimensions over all events and merges the lines after the mark."""
    early, full = facts_around(spark, root, split_epoch)
    table = VersionedTable(spark, out, FACT_KEY)
    table.commit(early)
    return incremental_run(table, full, lookback_days)


def skip_audit(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Full-build rows with no identical incremental row: 'missing' when the
    incremental fact lacks the line key, else 'differs'."""
    cols = full.columns
    same_row = None
    for c in cols:
        cond = full[c].eqNullSafe(incremental[c])
        same_row = cond if same_row is None else same_row & cond
    unmatched = full.join(incremental, same_row, "left_anti")
    line_keys = incremental.select(
        F.col("order_id").alias("_o"), F.col("product_id").alias("_p"), F.col("currency_code").alias("_c")
    ).distinct()
    has_line = (
        F.col("order_id").eqNullSafe(F.col("_o"))
        & F.col("product_id").eqNullSafe(F.col("_p"))
        & F.col("currency_code").eqNullSafe(F.col("_c"))
    )
    return (
        unmatched.join(line_keys, has_line, "left")
        .select(
            "order_id",
            "product_id",
            "currency_code",
            F.when(F.col("_o").isNull() & F.col("_p").isNull() & F.col("_c").isNull(), F.lit("missing"))
            .otherwise(F.lit("differs"))
            .alias("reason"),
        )
        .distinct()
    )


def lookback_audit(early: DataFrame, full: DataFrame, out: str, lookbacks: tuple[int, ...] = (0, 1, 7)) -> DataFrame:
    """What an incremental build still misses, by how far its mark looks back.

    For each lookback the fact starts from `early` and takes up `full` in one run under
    the new folder `out`. Columns: lookback_days, merged_rows (rows the run took),
    fact_rows, and the rows of `full` that are missing or stale afterwards."""
    spark, audits = full.sparkSession, []
    for name, fact in (("early", early), ("full", full)):  # written once, read for each lookback
        fact.write.parquet(f"{out}/{name}")
    early, full = (spark.read.parquet(f"{out}/{name}") for name in ("early", "full"))
    for days in lookbacks:
        table = VersionedTable(spark, f"{out}/fact_{days}", FACT_KEY)
        table.commit(early)
        merged = new_since_mark(full, early, lookback_days=days).agg(F.count(F.lit(1)).alias("merged_rows"))
        fact = incremental_run(table, full, days)
        reasons = skip_audit(full, fact).agg(
            F.count_if(F.col("reason") == "missing").alias("missing"), F.count_if(F.col("reason") == "differs").alias("stale")
        )
        audits.append(
            reasons.select(
                F.lit(days).alias("lookback_days"),
                merged.scalar().alias("merged_rows"),
                fact.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
                "missing",
                "stale",
            )
        )
    return reduce(DataFrame.unionByName, audits)
