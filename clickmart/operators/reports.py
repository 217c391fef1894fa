"""Dashboard tables and sales analyses over the order lines and the star schema.

All of them are grouped aggregates: Spark aggregates partially on each task
before the shuffle, so the exchanged data is one row per group and task, and
a hot group (one store, one proxy address) never lands whole on one task.
Small dimensions are joined after aggregation where the grain allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart import config
from clickmart.functions import dates, ids, money
from clickmart.operators import crawl, staging


def _revenue_sum() -> F.Column:
    """Σ revenue with nulls skipped; null when every line is null."""
    return F.sum("revenue").cast("decimal(38,2)").alias("revenue")


def revenue_by_store_month(stg_sales_order: DataFrame) -> DataFrame:
    return (
        stg_sales_order.groupBy("store_id", (F.col("date_id") / 100).cast("long").alias("month"))
        .agg(
            _revenue_sum(),
            F.sum("quantity").cast("long").alias("quantity"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def report_revenue_by_store(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    names = dim_store.groupBy("store_id").agg(F.min("store_name").alias("store_name"))
    agg = fact.groupBy("store_id", "currency_code").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        _revenue_sum(),
    )
    return agg.join(names, "store_id", "left").select(
        "store_id",
        "currency_code",
        "store_name",
        "orders",
        "units",
        "revenue",
        money.divide_round(F.col("revenue"), F.col("orders"), 2).alias("avg_order_value"),
    )


def report_geography(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    per_location = fact.groupBy("location_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    return (
        per_location.join(dim_location, "location_id", "inner")
        .groupBy("country_name", "region_name", "city_name")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            _revenue_sum(),
            F.sum("units").cast("long").alias("units"),
        )
    )


def report_time_trends(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = fact.groupBy("date_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    cal = dim_date.select("date_id", "year_number", "month", "day_of_week")
    return (
        per_day.join(cal, "date_id", "inner")
        .groupBy("year_number", "month", "day_of_week")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            _revenue_sum(),
            F.sum("units").cast("long").alias("units"),
        )
    )


def report_top_products(fact: DataFrame, dim_products: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the highest revenue (null last, ties by smaller id).

    The limit is the report itself: Spark keeps a top-n per task and merges
    them, so only n rows per task are exchanged.
    """
    per_product = fact.groupBy("product_id").agg(
        _revenue_sum(),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )
    top = per_product.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()).limit(n)
    names = dim_products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    ranked = top.join(names, "product_id", "left")
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "revenue",
        "units",
        "orders",
    )


def revenue_by_country_month(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    per_location = fact.groupBy(
        "location_id", (F.col("date_id") / 100).cast("long").alias("month"), "order_id"
    ).agg(F.sum("revenue").alias("revenue"))
    return (
        per_location.join(dim_location.select("location_id", "country_name"), "location_id", "inner")
        .groupBy("country_name", "month")
        .agg(_revenue_sum(), F.count_distinct("order_id").alias("orders"))
    )


def revenue_by_currency_day(stg_sales_order: DataFrame) -> DataFrame:
    return stg_sales_order.groupBy("currency_code", "date_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        _revenue_sum(),
        F.count_if(F.col("revenue").isNull()).alias("unpriced_lines"),
    )


def local_utc_date_mismatch(stg_sales_order: DataFrame) -> DataFrame:
    local_date = F.to_date(F.col("local_time"))
    local_id = dates.date_id(local_date)
    utc_day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    differs = local_id != F.col("date_id")
    return stg_sales_order.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("local_time").isNull()).alias("local_null"),
        F.count_if(differs).alias("mismatched"),
        F.coalesce(F.max(F.when(differs, F.abs(F.datediff(local_date, utc_day)))), F.lit(0))
        .cast("long")
        .alias("max_day_gap"),
    )


def fx_rate_coverage(stg_sales_order: DataFrame, fx: DataFrame) -> DataFrame:
    return (
        stg_sales_order.join(fx.select("currency_code"), "currency_code", "left_anti")
        .groupBy("currency_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def currency_token_audit(events: DataFrame, fx: DataFrame) -> DataFrame:
    tokens = staging.cart_elements(events).groupBy(F.col("raw_currency")).agg(
        F.count(F.lit(1)).alias("items")
    )
    rates = fx.select("currency_code", F.lit(True).alias("has"))
    return (
        tokens.select("raw_currency", money.currency_to_iso(F.col("raw_currency")).alias("currency_code"), "items")
        .join(rates, "currency_code", "left")
        .select("raw_currency", "currency_code", "items", F.coalesce("has", F.lit(False)).alias("has_rate"))
    )


def price_parse_audit(events: DataFrame) -> DataFrame:
    items = staging.cart_elements(events)
    return (
        items.select(
            money.currency_to_iso(F.col("raw_currency")).alias("currency_code"),
            money.price_outcome(F.col("raw_price")).alias("outcome"),
            "amount",
        )
        .groupBy("currency_code", "outcome")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("amount").cast("long").alias("amount_sum"))
    )


def repeat_checkout_orders(events: DataFrame) -> DataFrame:
    checkouts = staging.checkout_events(events).where(F.col("order_id").isNotNull())
    return (
        checkouts.select(
            ids.number_text_to_id(F.col("order_id"), "order_id").alias("order_id"), "_id", "store_id", "time_stamp"
        )
        .groupBy("order_id")
        .agg(
            F.count_distinct("_id").alias("checkout_events"),
            F.count_distinct("store_id").alias("stores"),
            F.min("time_stamp").alias("first_time_stamp"),
            F.max("time_stamp").alias("last_time_stamp"),
        )
        .where((F.col("checkout_events") > 1) | (F.col("stores") > 1))
    )


def order_header_ties(events: DataFrame) -> DataFrame:
    """Orders whose earliest items disagree on header values.

    Earliest is the smallest local time with nulls first, so any null local
    time makes the null items the earliest.
    """
    items = staging.cart_elements(events).where(F.col("order_id").isNotNull()).select(
        ids.number_text_to_id(F.col("order_id"), "order_id").alias("order_id"),
        "_id",
        dates.parse_local_time(F.col("local_time")).alias("local_time"),
        F.struct(
            F.col("user_id_db"), F.col("email_address"), F.col("store_id"), F.col("ip")
        ).alias("header"),
    )
    # Per (order, local time), keep the distinct events and headers; then keep
    # the earliest local time per order (null first) with a window over the
    # already reduced rows.
    per_time = items.groupBy("order_id", "local_time").agg(
        F.count_distinct("_id").alias("tied_events"),
        F.count_distinct("header").alias("variants"),
        F.count(F.lit(1)).alias("n"),
    )
    earliest = F.row_number().over(
        Window.partitionBy("order_id").orderBy(F.col("local_time").asc_nulls_first())
    )
    return (
        per_time.select("*", earliest.alias("rn"))
        .where((F.col("rn") == 1) & (F.col("variants") > 1))
        .select("order_id", F.col("tied_events").cast("long"), F.col("variants").cast("long"))
    )


def unknown_customer_orders(stg_sales_order: DataFrame, dim_customers: DataFrame) -> DataFrame:
    pairs = dim_customers.select("user_id_db", "email_address")
    unmatched = stg_sales_order.join(
        pairs,
        (stg_sales_order["user_id_db"] == pairs["user_id_db"])
        & (stg_sales_order["email_address"] == pairs["email_address"]),
        "left_anti",
    )
    reason = (
        F.when(F.col("user_id_db") == -1, F.lit("guest"))
        .when(F.col("email_address").isNull(), F.lit("null_email"))
        .otherwise(F.lit("no_match"))
    )
    return unmatched.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        _revenue_sum(),
    )


def customer_revenue_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        _revenue_sum(),
        F.min("local_time").alias("first_local_time"),
        F.max("local_time").alias("last_local_time"),
    )
    who = dim_customers.select("customer_id", "user_id_db", "email_address")
    return per_customer.join(who, "customer_id", "left").select(
        "customer_id", "user_id_db", "email_address", "orders", "revenue", "first_local_time", "last_local_time"
    )


def store_currency_mix(stg_sales_order: DataFrame, fx: DataFrame) -> DataFrame:
    per_pair = stg_sales_order.groupBy("store_id", "currency_code").agg(F.count(F.lit(1)).alias("lines"))
    store_total = F.sum("lines").over(Window.partitionBy("store_id"))
    rates = fx.select("currency_code", F.lit(True).alias("has"))
    return per_pair.join(rates, "currency_code", "left").select(
        "store_id",
        "currency_code",
        "lines",
        (F.col("lines") / store_total).cast("double").alias("share"),
        F.coalesce("has", F.lit(False)).alias("has_rate"),
    )


def browse_rows(events: DataFrame) -> DataFrame:
    """Product-event rows with the product id chosen by the crawl list's rule
    (no url needed)."""
    kind = F.col("collection")
    six = kind.isin(*config.PRODUCT_EVENT_TYPES)
    pid = F.when(
        six,
        F.when(F.col("product_id").isNull() | (F.col("product_id") == ""), F.col("viewing_product_id")).otherwise(
            F.col("product_id")
        ),
    ).otherwise(F.col("viewing_product_id"))
    return events.where(kind.isin(*config.ALL_PRODUCT_EVENT_TYPES)).select(pid.alias("pid"), "device_id")


def product_interest_vs_sales(events: DataFrame, stg_sales_order: DataFrame) -> DataFrame:
    interest = (
        browse_rows(events)
        .select(ids.digits_only_to_long(F.col("pid")).alias("product_id"), "device_id")
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices"))
    )
    sales = stg_sales_order.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        _revenue_sum(),
    )
    zero = F.lit(0).cast("long")
    return interest.join(sales, "product_id", "full").select(
        "product_id",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("devices", zero).alias("devices"),
        F.coalesce("units", zero).alias("units"),
        F.coalesce("orders", zero).alias("orders"),
        "revenue",
    )


def crawl_coverage(events: DataFrame, worklist: DataFrame, crawled: DataFrame) -> DataFrame:
    crawled_ids = crawled.select("product_id").distinct().withColumn("crawled", F.lit(True))
    listed = worklist.select("product_id").join(crawled_ids, "product_id", "left").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(F.col("crawled").isNotNull()).alias("crawled")
    )
    browse = (
        browse_rows(events)
        .where(F.col("pid").isNotNull() & (F.col("pid") != ""))
        .groupBy(F.col("pid").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .join(crawled_ids, "product_id", "left")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("event_rows"),
            F.coalesce(F.sum(F.when(F.col("crawled").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias(
                "covered_rows"
            ),
        )
    )
    return listed.select(
        F.col("listed").cast("long"),
        F.col("crawled").cast("long"),
        browse.select("event_rows").scalar().alias("event_rows"),
        browse.select("covered_rows").scalar().alias("covered_rows"),
    )
