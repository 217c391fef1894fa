"""Mart models: the five dimensions and the sales fact.

Every dimension but the date carries an unknown member (-1, 'Not defined')
that fact rows point to when their own key finds no match.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import config
from clickmart.functions import dates, keys

FACT_COLUMNS = (
    "SK_Fact_Sales",
    "order_id",
    "product_id",
    "date_id",
    "location_id",
    "ip_address",
    "customer_id",
    "store_id",
    "local_time",
    "quantity",
    "currency_code",
    "price",
    "revenue",
)


def _unknown_row(like: DataFrame, values: dict) -> DataFrame:
    """A one-row DataFrame with the schema of `like` holding `values`."""
    spark = like.sparkSession
    cols = [F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    return spark.range(1).select(*cols)


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """One row per distinct known (user_id_db, email_address), keyed by a hash
    of both, plus the unknown member."""
    known = (
        stg_customers.where(F.col("user_id_db").isNotNull())
        .select("user_id_db", "email_address")
        .distinct()
        .select(
            keys.joined_key(F.col("user_id_db"), F.col("email_address")).alias("customer_id"),
            "user_id_db",
            "email_address",
        )
    )
    return known.unionByName(
        _unknown_row(known, {"customer_id": -1, "user_id_db": -1, "email_address": config.NOT_DEFINED})
    )


def dim_date(spark: SparkSession, start: _dt.date = config.CALENDAR_START, end: _dt.date = config.CALENDAR_END) -> DataFrame:
    """One row per day from start to end, ascending, with calendar attributes.

    The rows are generated from the span, split into one range per year so
    that the work is spread over tasks.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days, 1, numPartitions=max(1, days // 366)).select(
        *dates.calendar_columns(d)
    ).orderBy("date_full")


def replace_placeholder(c, whole_value: bool = False):
    """'-' spelled out as 'Not defined': every dash inside the text, or only a
    text that is a single dash when whole_value is set."""
    if whole_value:
        return F.when(c == "-", F.lit(config.NOT_DEFINED)).otherwise(c)
    return F.replace(c, F.lit("-"), F.lit(config.NOT_DEFINED))


def dim_location(stg_location: DataFrame, whole_value: bool = False) -> DataFrame:
    """One row per place with placeholders spelled out, plus the unknown member.

    The key keeps its value from the unreplaced names.
    """
    places = stg_location.select(
        "location_id",
        replace_placeholder(F.col("country_name"), whole_value).alias("country_name"),
        replace_placeholder(F.col("region_name"), whole_value).alias("region_name"),
        replace_placeholder(F.col("city_name"), whole_value).alias("city_name"),
    ).distinct()
    nd = config.NOT_DEFINED
    return places.unionByName(
        _unknown_row(places, {"location_id": -1, "country_name": nd, "region_name": nd, "city_name": nd})
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Products with a non-null id (not deduplicated), plus the unknown member."""
    known = stg_products.where(F.col("product_id").isNotNull())
    nd = config.NOT_DEFINED
    return known.unionByName(
        _unknown_row(
            known,
            {
                "product_id": -1,
                "product_name": nd,
                "product_type": nd,
                "category_name": nd,
                "collection_name": nd,
                "gender": nd,
            },
        )
    )


def dim_store(stg_store: DataFrame) -> DataFrame:
    """Distinct stores with a non-null id, plus the unknown member."""
    known = stg_store.where(F.col("store_id").isNotNull()).distinct()
    return known.unionByName(_unknown_row(known, {"store_id": -1, "store_name": config.NOT_DEFINED}))


def fact_sales_order(
    stg_sales_order: DataFrame,
    dim_products: DataFrame,
    dim_store: DataFrame,
    dim_customers: DataFrame,
    stg_location: DataFrame,
) -> DataFrame:
    """The keyed sales fact: order lines with their dimension keys.

    The product and store dimensions add no column; their joins only repeat a
    line when the dimension repeats its key, which the key tests report. The
    joins use key-only projections, so Catalyst prunes the dimensions to one
    column and plans a broadcast only where the planner's size check allows.
    """
    lines = stg_sales_order.select(
        keys.joined_key(F.col("order_id"), F.col("product_id")).alias("SK_Fact_Sales"),
        "*",
    )
    prod_keys = dim_products.select(F.col("product_id").alias("_p"))
    store_keys = dim_store.select(F.col("store_id").alias("_s"))
    cust = dim_customers.select(
        F.col("customer_id"), F.col("user_id_db").alias("_cu"), F.col("email_address").alias("_ce")
    )
    loc = stg_location.select(F.col("location_id"), F.col("ip_address").alias("_ip"))

    fact = (
        lines.join(prod_keys, F.col("product_id") == F.col("_p"), "left")
        .join(store_keys, F.col("store_id") == F.col("_s"), "left")
        .join(
            cust,
            (F.col("user_id_db") == F.col("_cu")) & (F.col("email_address") == F.col("_ce")),
            "left",
        )
        .join(loc, F.col("ip_address") == F.col("_ip"), "left")
    )
    minus_one = F.lit(-1).cast("long")
    return fact.select(
        "SK_Fact_Sales",
        F.coalesce("order_id", minus_one).alias("order_id"),
        F.coalesce("product_id", minus_one).alias("product_id"),
        "date_id",
        F.coalesce("location_id", minus_one).alias("location_id"),
        "ip_address",
        F.coalesce("customer_id", minus_one).alias("customer_id"),
        F.coalesce("store_id", minus_one).alias("store_id"),
        "local_time",
        "quantity",
        "currency_code",
        "price",
        "revenue",
    )
