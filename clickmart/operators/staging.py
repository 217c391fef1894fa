"""Staging models: typed, cleaned rows built straight from the raw tables.

Plan shape of the sales model (the warehouse's core): checkout events are
filtered and pruned at the Parquet scan, cart arrays are unnested with only the
four needed fields, the tiny FX seed joins map-side, and order lines are
aggregated with a partial (map-side) aggregation before the one shuffle on
the line key. The per-order header is then picked with a window over the
already aggregated lines, so no raw row is shuffled twice and a hot order id
collapses before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart import config
from clickmart.functions import dates, ids, keys, money

_HEADER_FIELDS = ("date_id", "user_id_db", "email_address", "store_id", "ip_address")


def checkout_events(events: DataFrame, checkout_type: str = config.CHECKOUT) -> DataFrame:
    """Checkout rows only; the filter reaches the Parquet scan."""
    return events.where(F.col("collection") == checkout_type)


def cart_elements(events: DataFrame, checkout_type: str = config.CHECKOUT) -> DataFrame:
    """One row per cart element of each checkout event, with the raw event fields.

    Empty carts give no row. Only the cart fields the money models read are
    unnested, so nested option lists are never materialised.
    """
    cart = F.col("cart_products")
    zipped = F.arrays_zip(
        cart.getField("product_id").alias("item_product_id"),
        cart.getField("amount").alias("amount"),
        cart.getField("currency").alias("raw_currency"),
        cart.getField("price").alias("raw_price"),
    )
    return checkout_events(events, checkout_type).select(
        "_id",
        "order_id",
        "store_id",
        "user_id_db",
        "email_address",
        "ip",
        "time_stamp",
        "local_time",
        F.inline(zipped),
    )


def order_items(events: DataFrame, fx: DataFrame, currency_tokens: dict[str, str] | None = None) -> DataFrame:
    """Typed checkout items with their USD unit price.

    Items whose order id is null are dropped. Ids that are not numbers and
    local times that do not parse fail the job.
    """
    items = cart_elements(events).select(
        F.col("_id"),
        ids.number_text_to_id(F.col("order_id"), "order_id").alias("order_id"),
        ids.number_text_to_id(F.col("store_id"), "store_id").alias("store_id"),
        F.coalesce(ids.integer_text_or_null(F.col("user_id_db")), F.lit(-1).cast("long")).alias(
            "user_id_db"
        ),
        F.lower(F.col("email_address")).alias("email_address"),
        F.col("ip").alias("ip_address"),
        dates.epoch_to_date_id(F.col("time_stamp")).alias("date_id"),
        dates.parse_local_time(F.col("local_time")).alias("local_time"),
        F.col("item_product_id").alias("product_id"),
        money.currency_to_iso(F.col("raw_currency"), currency_tokens).alias("currency_code"),
        money.parse_locale_price(F.col("raw_price")).alias("unit_price"),
        F.col("amount").alias("quantity"),
    ).where(F.col("order_id").isNotNull())
    rates = fx.select("currency_code", F.col("rate_to_usd").cast("decimal(18,9)").alias("rate_to_usd"))
    return items.join(rates, "currency_code", "left").withColumn(
        "unit_usd", money.unit_usd(F.col("unit_price"), F.col("rate_to_usd"))
    )


def order_lines_from_items(items: DataFrame) -> DataFrame:
    """Aggregates typed items to one row per order, product and currency, with
    the order's header taken from its earliest item (null local time first,
    then smallest event id)."""
    header = F.struct(
        F.col("local_time"), F.col("_id"), *[F.col(c) for c in _HEADER_FIELDS]
    )
    lines = items.groupBy("order_id", "product_id", "currency_code").agg(
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("unit_usd") * F.col("quantity")).cast("decimal(38,2)").alias("revenue"),
        F.min(header).alias("line_header"),
    )
    order_header = F.min("line_header").over(Window.partitionBy("order_id"))
    return lines.select(
        "order_id",
        order_header.alias("h"),
        "product_id",
        "currency_code",
        "quantity",
        "revenue",
    ).select(
        "order_id",
        F.col("h.date_id").alias("date_id"),
        F.col("h.user_id_db").alias("user_id_db"),
        F.col("h.email_address").alias("email_address"),
        F.col("h.store_id").alias("store_id"),
        F.col("h.ip_address").alias("ip_address"),
        F.col("h.local_time").alias("local_time"),
        "product_id",
        "currency_code",
        F.col("quantity").cast("long").alias("quantity"),
        money.weighted_price(F.col("revenue"), F.col("quantity")).alias("price"),
        "revenue",
    )


def stg_sales_order(events: DataFrame, fx: DataFrame, currency_tokens: dict[str, str] | None = None) -> DataFrame:
    """USD order lines per (order_id, product_id, currency_code) with one header per order."""
    return order_lines_from_items(order_items(events, fx, currency_tokens))


def customer_columns(checkouts: DataFrame, *others: str) -> DataFrame:
    """User id and lower-cased email of each row, then its `others`."""
    return checkouts.select(
        ids.integer_text_or_null(F.col("user_id_db")).alias("user_id_db"),
        F.coalesce(F.lower(F.col("email_address")), F.lit(config.NOT_DEFINED)).alias("email_address"),
        *others,
    )


def stg_customers(events: DataFrame) -> DataFrame:
    """User id and lower-cased email of every checkout event; nothing is deduplicated."""
    return customer_columns(checkout_events(events))


def stg_store(events: DataFrame) -> DataFrame:
    """Distinct checkout stores with a display name from the raw id text.

    '6' and '06' give one id with two names; non-integer ids fail the job.
    """
    return (
        checkout_events(events)
        .select(
            ids.integer_text_strict(F.col("store_id"), "store_id").alias("store_id"),
            F.concat(F.lit("Store "), F.col("store_id")).alias("store_name"),
        )
        .distinct()
    )


def stg_location(ip_locations: DataFrame) -> DataFrame:
    """Bridge from IP address to a place key hashed from the place names only."""
    return ip_locations.select(
        keys.joined_key(F.col("country"), F.col("region"), F.col("city"), null_as_empty=True).alias(
            "location_id"
        ),
        F.col("ip").alias("ip_address"),
        F.col("country").alias("country_name"),
        F.col("region").alias("region_name"),
        F.col("city").alias("city_name"),
    ).distinct()


def stg_products(crawl_product: DataFrame) -> DataFrame:
    """Typed product attributes from crawled product records; not deduplicated."""
    nd = F.lit(config.NOT_DEFINED)
    ptype = F.col("product_type")
    collection = F.col("collection")
    renamed = None
    for raw, new in config.COLLECTION_RENAMES.items():
        renamed = (F.when(collection == raw, F.lit(new)) if renamed is None else renamed.when(collection == raw, F.lit(new)))
    collection_name = renamed.otherwise(F.coalesce(collection, nd)) if renamed is not None else F.coalesce(collection, nd)
    return crawl_product.select(
        ids.integer_text_strict(F.col("product_id"), "product_id").alias("product_id"),
        F.coalesce(F.col("name"), nd).alias("product_name"),
        F.when(ptype.isNull() | ptype.isin(*config.UNDEFINED_PRODUCT_TYPES), nd)
        .otherwise(ptype)
        .alias("product_type"),
        F.coalesce(F.col("category_name"), nd).alias("category_name"),
        collection_name.alias("collection_name"),
        F.when(
            (collection == config.GENDER_BLANKING_COLLECTION) | F.col("gender").isNull(), nd
        )
        .otherwise(F.col("gender"))
        .alias("gender"),
    )
