"""Visitor behaviour: sessions, recommendations, campaigns and shop-local hours.

Rows are reduced per device and second before any window runs, so a device that
sends a large share of all events is never sorted whole: its window holds at
most one row per second of the log's time span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart import config
from clickmart.functions import dates, ids
from clickmart.operators import staging

SESSION_GAP = 1800
TOUCH_DAYS = 30
LOCAL_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
CHOOSING = ("select_product_option", "select_product_option_quality")
STEPS = {"product_views": "view_product_detail", "cart_adds": "add_to_cart_action", "checkouts": config.CHECKOUT}
SHOWN = {
    "shown": "product_detail_recommendation_visible",
    "noticed": "product_detail_recommendation_noticed",
    "clicked": "product_view_all_recommend_clicked",
}


def _is(event_type: str) -> Column:
    return F.col("collection") == event_type


def visitor_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per visit: a device's events with at most `gap` seconds between neighbours.

    Copies of an event (equal _id) count once; events without a device or time
    are left out."""
    seconds = (
        events.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
        .select("_id", "device_id", "time_stamp", "collection", "current_url")
        .dropDuplicates(["_id"])
        .groupBy("device_id", "time_stamp")
        .agg(
            F.count(F.lit(1)).alias("events"),
            *[F.count_if(_is(t)).alias(name) for name, t in STEPS.items()],
            F.min(F.struct("_id", "current_url")).alias("first"),
        )
    )
    by_time = Window.partitionBy("device_id").orderBy("time_stamp")
    opens = F.coalesce(F.col("time_stamp") - F.lag("time_stamp").over(by_time) > gap, F.lit(True))
    visits = (
        seconds.withColumn("opens", opens.cast("int"))
        .withColumn("visit", F.sum("opens").over(by_time))
        .groupBy("device_id", "visit")
        .agg(
            F.min("time_stamp").alias("started_at"),
            F.max("time_stamp").alias("ended_at"),
            *[F.sum(name).cast("long").alias(name) for name in ("events", *STEPS)],
            F.min(F.struct("time_stamp", "first")).getField("first").getField("current_url").alias("entry_url"),
        )
    )
    stage = (
        F.when(F.col("checkouts") > 0, "checkout")
        .when(F.col("cart_adds") > 0, "cart")
        .when(F.col("product_views") > 0, "product")
        .otherwise("browse")
    )
    return visits.select("device_id", "started_at", "ended_at", "events", *STEPS, "entry_url", stage.alias("stage"))


def recommendation_performance(events: DataFrame) -> DataFrame:
    """How often each recommended product was shown, noticed and clicked, and how
    many of its visitors bought it at or after the first time they met it."""
    product, place = "recommendation_product_id", "recommendation_clicked_position"
    met = (
        events.where(F.col("collection").isin(*SHOWN.values()) & (F.col(product) != ""))
        .select("_id", product, "device_id", "time_stamp", "collection", place)
        .dropDuplicates(["_id"])
        .groupBy(product, "device_id")
        .agg(
            *[F.count_if(_is(t)).alias(name) for name, t in SHOWN.items()],
            F.sum(F.when(_is(SHOWN["clicked"]), F.col(place))).alias("places"),
            F.count(F.when(_is(SHOWN["clicked"]), F.col(place))).alias("placed"),
            F.min("time_stamp").alias("met_at"),
        )
    )
    bought = (
        staging.checkout_events(events)
        .where(F.col("device_id").isNotNull())
        .select("device_id", "time_stamp", F.explode(F.col("cart_products.product_id").cast("array<string>")).alias(product))
        .groupBy("device_id", product)
        .agg(F.max("time_stamp").alias("bought_at"))
    )
    return (
        met.join(bought, ["device_id", product], "left")
        .groupBy(product)
        .agg(
            *[F.sum(name).cast("long").alias(name) for name in SHOWN],
            F.try_divide(F.sum("places").cast("double"), F.sum("placed")).alias("avg_position"),
            F.count("device_id").alias("visitors"),
            F.count_if(F.col("bought_at") >= F.col("met_at")).alias("buyers"),
        )
    )


def hourly_local_traffic(events: DataFrame) -> DataFrame:
    """Events and checkouts per shop-local weekday and hour.

    Events whose local time is missing or unreadable share one row without
    weekday and hour."""
    rows = events.select("_id", "collection", "time_stamp", "local_time").dropDuplicates(["_id"])
    day_text, clock = (F.split_part("local_time", F.lit(" "), F.lit(i)) for i in (1, 2))
    day = F.when(F.col("local_time").rlike(LOCAL_TIME), F.try_to_timestamp(day_text, F.lit("yyyy-M-d")).cast("date"))
    hour = F.when(day.isNotNull(), F.split_part(clock, F.lit(":"), F.lit(1)).try_cast("int"))
    return (
        rows.select("collection", "time_stamp", day.alias("day"), hour.alias("hour"))
        .groupBy(F.date_format("day", "EEEE").alias("day_of_week"), "hour")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(_is(config.CHECKOUT)).alias("checkouts"),
            F.count_if(F.col("day") != dates.utc_date(F.col("time_stamp"))).alias("other_utc_day"),
        )
    )


def campaign_revenue(events: DataFrame, order_lines: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Orders and USD revenue per campaign, each order credited to the latest
    campaign visit by its device within `days` days up to its first checkout."""
    orders = order_lines.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    at = F.struct(F.col("time_stamp").isNull(), "time_stamp", "_id", "device_id")
    checkouts = (
        staging.checkout_events(events)
        .select(ids.number_text_to_id(F.col("order_id"), "order_id").alias("order_id"), at.alias("at"))
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("at").alias("at"))
        .select("order_id", "at.time_stamp", "at.device_id")
    )
    touch = F.struct("time_stamp", "_id", "utm_source", "utm_medium")
    touches = (
        events.where(~F.col("utm_source").isin("", "False") & F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
        .groupBy("device_id", "time_stamp")
        .agg(F.max(touch).alias("touch"))
    )
    # Checkouts and campaign visits in one timeline per device: a checkout takes the last visit up to it.
    timeline = checkouts.select("device_id", "time_stamp", "order_id", F.lit(None).cast(touches.schema["touch"].dataType).alias("touch"))
    timeline = timeline.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull()).unionByName(
        touches.withColumn("order_id", F.lit(None).cast("long"))
    )
    so_far = Window.partitionBy("device_id").orderBy("time_stamp").rangeBetween(Window.unboundedPreceding, 0)
    credited = (
        timeline.withColumn("last", F.max("touch").over(so_far))
        .where(F.col("order_id").isNotNull() & (F.col("time_stamp") - F.col("last.time_stamp") <= days * 86400))
        .select("order_id", "last.utm_source", "last.utm_medium")
    )
    return (
        orders.join(credited, "order_id", "left")
        .groupBy("utm_source", "utm_medium")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def _pairs(options: Column) -> Column:
    """The distinct (option_label, value_label) pairs of a list of options."""
    zipped = F.arrays_zip(
        options.getField("option_label").alias("option_label"), options.getField("value_label").alias("value_label")
    )
    return F.array_distinct(zipped)


def option_choices_vs_sales(events: DataFrame) -> DataFrame:
    """How often visitors chose each option value, and how often it was bought.

    One row per (option_label, value_label), null being a value of its own: choices
    (distinct events choosing it) and devices that made them; units in carts that
    were checked out, where a cart item counts once for a pair however often it
    lists it, and the distinct orders of these items."""
    pair = ("option_label", "value_label")
    chosen = (
        events.where(F.col("collection").isin(*CHOOSING))
        .select("_id", "device_id", F.inline(_pairs(F.col("option"))))
        .groupBy(*pair)
        .agg(F.count_distinct("_id").alias("choices"), F.count_distinct("device_id").alias("devices"))
        .select(*pair, "choices", "devices", F.lit(0).alias("units"), F.lit(0).alias("orders"))
    )
    cart = F.col("cart_products")
    items = (
        staging.checkout_events(events)
        .where(F.col("order_id").isNotNull())
        .select("order_id", F.inline(F.arrays_zip(cart.getField("amount").alias("amount"), cart.getField("option").alias("parts"))))
    )
    bought = (
        items.select(
            ids.number_text_to_id(F.col("order_id"), "order_id").alias("order_id"), "amount", F.inline(_pairs(F.col("parts")))
        )
        .groupBy(*pair)
        .agg(F.sum("amount").alias("units"), F.count_distinct("order_id").alias("orders"))
        .select(*pair, F.lit(0).alias("choices"), F.lit(0).alias("devices"), F.coalesce("units", F.lit(0)).alias("units"), "orders")
    )
    counts = ("choices", "devices", "units", "orders")
    both = chosen.unionByName(bought).groupBy(*pair)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def search_term_results(events: DataFrame, within: int = SESSION_GAP) -> DataFrame:
    """What each search term led to: its searches and their devices, the searches after
    which a product was viewed, put in the cart or bought, and those with none of these.

    An event follows its device's last search before it, if that is at most `within`
    seconds old. Terms are compared in lower case with single spaces. Searches without a
    device or time are counted, and nothing follows them."""
    steps = dict(zip(("viewed", "added", "bought"), STEPS.values(), strict=True))
    term = F.trim(F.regexp_replace(F.lower("key_search"), r"(?U)\s+", " "))
    rows = (
        events.select("_id", "device_id", "time_stamp", "collection", term.alias("term"))
        .where((F.col("term") != "") | F.col("collection").isin(*steps.values()))
        .dropDuplicates(["_id"])
    )
    search = F.coalesce(F.col("term") != "", F.lit(False))
    # First within each second, then over one row per device and second.
    second = Window.partitionBy("device_id", "time_stamp").orderBy("_id")
    timed = rows.where(F.col("device_id").isNotNull() & F.col("time_stamp").isNotNull())
    seconds = (
        timed.withColumn("same", F.max(F.when(search, F.col("_id"))).over(second))
        .groupBy("device_id", "time_stamp")
        .agg(
            F.max("same").alias("last"),
            F.collect_set(F.when(~search & F.col("same").isNotNull(), F.struct(F.col("same").alias("search"), "collection"))).alias("inside"),
            F.collect_set(F.when(~search & F.col("same").isNull(), F.col("collection"))).alias("outside"),
        )
    )
    earlier = Window.partitionBy("device_id").orderBy("time_stamp").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.when(F.col("last").isNotNull(), F.struct("time_stamp", F.col("last").alias("search")))
    followed = seconds.withColumn("before", F.last(opened, ignorenulls=True).over(earlier))
    led = followed.select(F.inline("inside")).union(
        followed.where(F.col("time_stamp") - F.col("before.time_stamp") <= within)
        .select("before.search", F.explode("outside"))
    )
    results = led.groupBy("search").agg(*[F.max(_is(t)).alias(name) for name, t in steps.items()])
    searches = rows.where(search).select(F.col("_id").alias("search"), "device_id", "term")
    return (
        searches.join(results, "search", "left")
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_distinct("device_id").alias("devices"),
            *[F.count_if(F.col(name)).alias(name) for name in steps],
            F.count_if(~F.coalesce(F.greatest(*steps), F.lit(False))).alias("dead_ends"),
        )
    )
