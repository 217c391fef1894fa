"""Dates and times: UTC days from epoch seconds, shop-local clock times and
calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop-local clock text: year-month-day hour:minute:second, zero padding optional.
LOCAL_TIME_FORMAT = "yyyy-M-d H:m:s"


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))


def date_id(d: Column) -> Column:
    """yyyyMMdd of a date as a long."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def epoch_to_date_id(epoch_seconds: Column) -> Column:
    """yyyyMMdd of the UTC day of epoch seconds."""
    return date_id(utc_date(epoch_seconds))


def parse_local_time(c: Column) -> Column:
    """Shop-local clock text to a zoneless timestamp; unparsable text fails the job."""
    parsed = F.try_to_timestamp(c, F.lit(LOCAL_TIME_FORMAT)).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), F.to_timestamp_ntz(c, F.lit(LOCAL_TIME_FORMAT))
    ).otherwise(
        F.raise_error(F.concat(F.lit("local_time is not a Y-M-D H:M:S time: "), c)).cast(
            "timestamp_ntz"
        )
    )


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first
    Sunday are week 0."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def calendar_columns(d: Column) -> list[Column]:
    """The calendar attributes of a date, in dimension order."""
    return [
        date_id(d).alias("date_id"),
        d.alias("date_full"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.trunc(d, "month").alias("year_month"),
        F.month(d).cast("long").alias("month"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        sunday_week(d).alias("week_of_year"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_number"),
        F.trunc(d, "year").alias("year"),
        F.year(d).cast("long").alias("year_number"),
    ]
