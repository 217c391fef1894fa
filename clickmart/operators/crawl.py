"""Product crawl: the work list from product events, fetch URLs, and product
records extracted from crawler responses.

The live crawler (threads, pauses, retries over the network) is not part of
this library; its responses arrive as a table, one row per request, and every
step here is a table operation over it: classify each response, pick per
product the first valid one by round, storefront and attempt, and replay the
retry rounds as counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import config
from clickmart.functions import pages
from clickmart.session import accept_repeated_keys

TEXT_FIELDS = (
    "name",
    "product_type",
    "sku",
    "collection_id",
    "collection",
    "category",
    "category_name",
    "store_code",
    "gender",
)
PRICE_FIELDS = ("price", "min_price", "max_price")
RESPONSE_KEY = ("product_id", "round", "tld", "attempt")


def product_refs(events: DataFrame) -> DataFrame:
    """(pid, url, time_stamp, _id, device_id) of product events with a usable pid and url.

    Six event types name the product in product_id (else viewing_product_id
    when that is null or empty) on current_url; the recommendation click names
    it in viewing_product_id on referrer_url.
    """
    kind = F.col("collection")
    six = kind.isin(*config.PRODUCT_EVENT_TYPES)
    click = kind == config.RECOMMEND_CLICK_TYPE
    pid = F.when(
        six,
        F.when(
            F.col("product_id").isNull() | (F.col("product_id") == ""), F.col("viewing_product_id")
        ).otherwise(F.col("product_id")),
    ).when(click, F.col("viewing_product_id"))
    url = F.when(six, F.col("current_url")).when(click, F.col("referrer_url"))
    return (
        events.where(kind.isin(*config.ALL_PRODUCT_EVENT_TYPES))
        .select(pid.alias("pid"), url.alias("url"), "time_stamp", "_id", "device_id")
        .where(F.col("pid").isNotNull() & (F.col("pid") != "") & F.col("url").isNotNull() & (F.col("url") != ""))
    )


def product_ids_to_crawl(events: DataFrame) -> DataFrame:
    """Each product once with the URL of its earliest sighting.

    Earliest is by time_stamp (null last), then smallest _id; the minimum of a
    struct is a partial aggregate, so even a hot product collapses map-side.
    """
    first = F.min(
        F.struct(F.col("time_stamp").isNull().alias("late"), "time_stamp", "_id", "url")
    )
    return (
        product_refs(events)
        .groupBy("pid")
        .agg(first.alias("f"))
        .select(F.col("pid").alias("product_id"), F.col("f.url").alias("url"))
    )


def url_worklist(product_ids: DataFrame, template: str = config.PRODUCT_URL_TEMPLATE,
                 storefronts: tuple[str, ...] = config.STOREFRONTS) -> DataFrame:
    """One fetch URL per product and storefront, with the storefront's priority."""
    fronts = F.array(
        *[F.struct(F.lit(t).alias("tld"), F.lit(i + 1).alias("priority")) for i, t in enumerate(storefronts)]
    )
    url = F.replace(F.replace(F.lit(template), F.lit("{tld}"), F.col("tld")), F.lit("{id}"), F.col("product_id"))
    return (
        product_ids.select("product_id", F.inline(fronts))
        .select("product_id", "tld", F.col("priority").cast("int").alias("priority"), url.alias("url"))
    )


def classify_responses(fetched: DataFrame) -> DataFrame:
    """Every response with its outcome and, when valid, its product record.

    Columns: the response key, status, outcome ('no_response', 'http_error',
    'no_object', 'unparsable', 'rejected' or 'valid'), strict (true for strict
    JSON, false for a repaired object), page_product_id (as written) and the
    record's 13 extracted columns. The html never leaves this projection, so
    no later shuffle moves page bodies.
    """
    accept_repeated_keys(fetched.sparkSession)
    obj = pages.extract_object(F.col("html"))
    with_obj = fetched.select(*RESPONSE_KEY, "status", F.when(F.col("status") == 200, obj).alias("obj"))
    strict_typed = pages.parse_typed(F.col("obj"), loose=False)
    parsed = with_obj.select(
        *RESPONSE_KEY,
        "status",
        "obj",
        strict_typed.alias("s_typed"),
    ).select(
        *RESPONSE_KEY,
        "status",
        "obj",
        "s_typed",
        F.when(
            (F.col("obj") != "") & F.col("s_typed").isNull(), pages.repair_loose(F.col("obj"))
        ).alias("repaired"),
    )
    loose_typed = pages.parse_typed(F.col("repaired"), loose=True)
    typed = F.coalesce(F.col("s_typed"), loose_typed)
    raw = F.when(F.col("s_typed").isNotNull(), pages.parse_text(F.col("obj"), loose=False)).otherwise(
        pages.parse_text(F.col("repaired"), loose=True)
    )
    objs = parsed.select(
        *RESPONSE_KEY,
        "status",
        "obj",
        F.col("s_typed").isNotNull().alias("is_strict"),
        typed.alias("m"),
        raw.alias("r"),
    )
    # Each stage is its own projection so that every parsed value and its JSON
    # kind is computed once and the generated code stays small.
    fields = ("product_id", "qty") + PRICE_FIELDS + TEXT_FIELDS
    values = objs.select(
        *RESPONSE_KEY,
        "status",
        "obj",
        "is_strict",
        F.col("m").isNotNull().alias("parsed"),
        F.map_contains_key(F.col("m"), F.lit("store_code")).alias("has_store_code"),
        *[F.try_element_at(F.col("m"), F.lit(k)).alias(f"v_{k}") for k in fields],
        *[F.try_element_at(F.col("r"), F.lit(k)).alias(f"raw_{k}") for k in fields],
    )
    kinds = values.select("*", *[pages.json_kind(F.col(f"v_{k}")).alias(f"k_{k}") for k in fields])

    def v(k: str):
        return F.col(f"v_{k}")

    def kd(k: str):
        return F.col(f"k_{k}")

    numbers = kinds.select(
        "*",
        *[
            F.when(pages.truthy(v(k), kd(k)), pages.to_float(v(k), kd(k))).otherwise(F.lit(0.0)).alias(f"n_{k}")
            for k in PRICE_FIELDS
        ],
        F.when(pages.truthy(v("qty"), kd("qty")), pages.to_int(v("qty"), kd("qty")))
        .otherwise(F.lit(1).cast("long"))
        .alias("n_qty"),
        (pages.truthy(v("product_id"), kd("product_id")) & pages.truthy(v("name"), kd("name"))).alias("named"),
    )
    numbers_ok = F.col("n_qty").isNotNull()
    for k in PRICE_FIELDS:
        numbers_ok = numbers_ok & F.col(f"n_{k}").isNotNull()
    outcome = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.coalesce(F.col("obj"), F.lit("")) == "", F.lit("no_object"))
        .when(~F.col("parsed"), F.lit("unparsable"))
        .when(~(F.col("named") & numbers_ok), F.lit("rejected"))
        .otherwise(F.lit("valid"))
    )
    texts = {k: pages.as_text(v(k), kd(k), F.col(f"raw_{k}")) for k in TEXT_FIELDS}
    texts["store_code"] = F.when(
        F.col("parsed") & ~F.col("has_store_code"), F.lit(config.DEFAULT_STORE_CODE)
    ).otherwise(texts["store_code"])
    return numbers.select(
        *RESPONSE_KEY,
        "status",
        outcome.alias("outcome"),
        F.when(F.col("parsed"), F.col("is_strict")).alias("strict"),
        F.when(F.col("parsed"), F.col("raw_product_id")).alias("page_product_id"),
        texts["name"].alias("name"),
        texts["product_type"].alias("product_type"),
        texts["sku"].alias("sku"),
        F.col("n_price").alias("price"),
        F.col("n_min_price").alias("min_price"),
        F.col("n_max_price").alias("max_price"),
        F.col("n_qty").alias("qty"),
        texts["collection_id"].alias("collection_id"),
        texts["collection"].alias("collection"),
        texts["category"].alias("category"),
        texts["category_name"].alias("category_name"),
        texts["store_code"].alias("store_code"),
        texts["gender"].alias("gender"),
    )


def page_object_extraction(fetched: DataFrame) -> DataFrame:
    """One classified row per distinct response key (logged copies count once)."""
    classified = classify_responses(fetched).select(
        *RESPONSE_KEY, "status", "outcome", "strict", "page_product_id"
    )
    return classified.dropDuplicates(list(RESPONSE_KEY))


def _storefront_priority(storefronts: tuple[str, ...]) -> F.Column:
    pos = F.array_position(F.array(*[F.lit(t) for t in storefronts]), F.col("tld"))
    return F.when(pos > 0, pos).otherwise(F.lit(len(storefronts) + 1))


def crawl_product(fetched: DataFrame, storefronts: tuple[str, ...] = config.STOREFRONTS) -> DataFrame:
    """One record per requested product with a valid response: the first valid
    one by round, storefront priority and attempt. The product id is the one
    requested, not the one the page names."""
    return choose_records(classify_responses(fetched), storefronts)


def choose_records(classified: DataFrame, storefronts: tuple[str, ...] = config.STOREFRONTS) -> DataFrame:
    """Per product, the record of its first valid classified response."""
    # The choice is a conditional minimum rather than a filter, so that the
    # optimizer has no predicate to push into (and copy through) the parse.
    record_cols = ["name", "product_type", "sku", "price", "min_price", "max_price", "qty",
                   "collection_id", "collection", "category", "category_name", "store_code", "gender"]
    candidate = F.struct(
        F.col("round"), _storefront_priority(storefronts).alias("priority"), F.col("attempt"),
        *[F.col(c) for c in record_cols]
    )
    first = F.min(F.when(F.col("outcome") == "valid", candidate))
    return (
        classified.groupBy("product_id")
        .agg(first.alias("f"))
        .where(F.col("f").isNotNull())
        .select("product_id", *[F.col(f"f.{c}").alias(c) for c in record_cols])
    )


def first_valid_round(fetched: DataFrame, max_rounds: int = config.MAX_CRAWL_ROUNDS) -> DataFrame:
    """(product_id, first_valid) for every requested product; null when no
    round up to max_rounds had a valid response."""
    return first_valid_round_of(classify_responses(fetched), max_rounds)


def first_valid_round_of(classified: DataFrame, max_rounds: int = config.MAX_CRAWL_ROUNDS) -> DataFrame:
    """first_valid_round over already classified responses."""
    classified = classified.select("product_id", "round", "outcome")
    in_rounds = (F.col("round") >= 1) & (F.col("round") <= max_rounds) & (F.col("outcome") == "valid")
    return classified.groupBy("product_id").agg(
        F.min(F.when(in_rounds, F.col("round"))).alias("first_valid")
    )


def crawl_retry_rounds(fetched: DataFrame, max_rounds: int = config.MAX_CRAWL_ROUNDS) -> DataFrame:
    """Replays the retry rounds as counts: per round that runs, products
    attempted, succeeded and still pending.

    A product is retried in every round up to its first valid response, so
    round r attempts the products whose first valid round is r or later (or
    none) and succeeds for those whose first valid round is r. The replay is
    one aggregate per product and one conditional count per round; a round
    runs while it has products to attempt.
    """
    return rounds_of(first_valid_round(fetched, max_rounds), max_rounds)


def rounds_of(first: DataFrame, max_rounds: int = config.MAX_CRAWL_ROUNDS) -> DataFrame:
    """Round counts from (product_id, first_valid)."""
    fv = F.col("first_valid")
    aggs = []
    for r in range(1, max_rounds + 1):
        aggs.append(F.count_if(fv.isNull() | (fv >= r)).alias(f"a{r}"))
        aggs.append(F.count_if(fv == r).alias(f"s{r}"))
    wide = first.agg(*aggs)
    rounds = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(r).cast("int").alias("round"),
                    F.col(f"a{r}").cast("long").alias("attempted"),
                    F.col(f"s{r}").cast("long").alias("succeeded"),
                )
                for r in range(1, max_rounds + 1)
            ]
        )
    )
    return (
        wide.select(rounds)
        .where(F.col("attempted") > 0)
        .select("round", "attempted", "succeeded", (F.col("attempted") - F.col("succeeded")).alias("pending"))
    )


def pending_products(worklist: DataFrame, crawled: DataFrame) -> DataFrame:
    """Work-list products whose id text matches no extracted record."""
    return worklist.join(crawled.select("product_id"), "product_id", "left_anti")
