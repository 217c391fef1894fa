"""Profiles of the event table: missing values, distinct values (exact and
approximate), daily volumes and address counts.

Profiles over many columns are computed in one aggregate pass and turned into
rows afterwards, so the table is scanned once. Approximate counts use
HyperLogLog++ sketches, which merge map-side and never shuffle raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart import config
from clickmart.functions import dates


def _rows(wide: DataFrame, names: list[str], fields: list[tuple[str, str]]) -> DataFrame:
    """Turns a one-row frame of per-column results into one row per column.

    fields: (output name, wide column prefix) pairs.
    """
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        *[F.col(f"{prefix}{i}").alias(out) for out, prefix in fields],
                    )
                    for i, n in enumerate(names)
                ]
            )
        )
    )


def event_nulls(events: DataFrame) -> DataFrame:
    """Per top-level column: all rows, null rows and empty rows ('' text or an
    empty list)."""
    names = events.columns
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, f in enumerate(events.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            empty = F.count_if(c == "")
        elif isinstance(f.dataType, T.ArrayType):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(empty.alias(f"e{i}"))
    wide = events.agg(*aggs)
    return _rows(
        wide.select("*", *[F.col("total").alias(f"t{i}") for i in range(len(names))]),
        names,
        [("total_rows", "t"), ("null_rows", "n"), ("empty_rows", "e")],
    ).select("column_name", *[F.col(c).cast("long").alias(c) for c in ("total_rows", "null_rows", "empty_rows")])


def _scalar_columns(events: DataFrame) -> list[str]:
    return [
        f.name
        for f in events.schema.fields
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    ]


def event_distinct(events: DataFrame) -> DataFrame:
    """Exact distinct non-null values per scalar column."""
    names = _scalar_columns(events)
    # A null value for each column keeps columns of an empty table in the result.
    every = F.array(*[F.struct(F.lit(n), F.lit(None).cast("string")) for n in names])
    values = _long_values(events, names).union(events.sparkSession.range(1).select(F.inline(every)))
    return values.distinct().groupBy("column_name").agg(F.count("value").alias("distinct_values"))


def _long_values(events: DataFrame, names: list[str]) -> DataFrame:
    """(column_name, value as text) for every row and scalar column.

    Text is an exact stand-in for distinct counting: distinct values of one
    column stay distinct as text.
    """
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").cast("string").alias("value")) for n in names]
    )
    return events.select(F.inline(pairs))


def event_distinct_approx(events: DataFrame, rsd: float = config.APPROX_RSD) -> DataFrame:
    """Estimated distinct non-null values per scalar column (HyperLogLog++).

    Columns are turned into (column, value) rows and sketched per column, so
    a single small sketch per column and task crosses the network.
    """
    names = _scalar_columns(events)
    return (
        _long_values(events, names)
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
    )


def distinct_ip_count(events: DataFrame) -> DataFrame:
    return events.agg(
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_if(F.col("ip").isNull()).alias("null_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_ip_count_approx(events: DataFrame, rsd: float = config.APPROX_RSD) -> DataFrame:
    return events.agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_distinct_devices_approx(events: DataFrame, rsd: float = config.APPROX_RSD) -> DataFrame:
    return events.groupBy(dates.utc_date(F.col("time_stamp")).alias("event_date")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_estimate"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("ips_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def events_by_type_day(events: DataFrame) -> DataFrame:
    """Daily events per type; copies of an event (equal _id) count once."""
    return events.groupBy("collection", dates.utc_date(F.col("time_stamp")).alias("event_date")).agg(
        F.count_distinct("_id").alias("events"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("ip").alias("ips"),
    )


def events_by_country(events: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Events (distinct _id) and distinct IP texts per visitor country.

    Events are first reduced to distinct ids per address, so only addresses
    meet the location table; a proxy address is one row there.
    """
    per_ip = events.groupBy("ip").agg(F.count_distinct("_id").alias("events"))
    located = per_ip.join(ip_locations.select("ip", "country"), "ip", "left")
    return located.groupBy("country").agg(
        F.sum("events").cast("long").alias("events"), F.count("ip").alias("ips")
    )


def top_ips_by_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The n addresses with the most rows, with their share of all rows."""
    per_ip = (
        events.groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.lower(F.col("user_agent")).contains("bot")).alias("bot_rows"),
        )
    )
    total = per_ip.agg(F.sum("events")).scalar()
    top = (
        per_ip.where(F.col("ip").isNotNull())
        .orderBy(F.col("events").desc(), F.col("ip").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("events").desc(), F.col("ip").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "ip",
        F.col("events").cast("long"),
        (F.col("events") / total).cast("double").alias("share"),
        F.col("bot_rows").cast("long"),
    )


def load_audit_counts(docs: DataFrame, events: DataFrame) -> DataFrame:
    """Dump lines and objects, and rows, ids and typed row counts of the events."""
    from clickmart.operators import conform

    summary = conform.event_file_lines(docs)
    line = F.struct("file_name", "line_no")
    dump = summary.agg(
        F.count_distinct(line).alias("dump_lines"),
        F.count_distinct(F.when(F.col("is_object"), line)).alias("dump_objects"),
    )
    ev = events.agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count_distinct("_id").alias("event_ids"),
        F.count_if(F.col("collection").isin(*config.ALL_PRODUCT_EVENT_TYPES)).alias("product_event_rows"),
        F.count_if(F.col("collection") == config.CHECKOUT).alias("checkout_rows"),
        F.count_distinct("ip").alias("distinct_ips"),
    )

    def rows(found: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value")) for m in found.columns]
        return found.select(F.inline(F.array(*pairs)))

    return rows(dump).union(rows(ev))
