"""Runnable jobs: each takes a session and the folder holding the shop's raw
tables and returns its result as a DataFrame.

Jobs whose purpose includes publishing something (a CSV work list, a lake
table, a quarantine folder) return the result read back from what was written.
What they publish lasts: it has one place per folder of raw tables inside the
cluster's shared checkpoint folder. Another run replaces it, adds to it or goes
on from it, and any session can read the tables by name with `published`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import config
from clickmart.operators import (
    conform,
    crawl,
    exports,
    geo,
    history,
    identities,
    incremental,
    profiling,
    quality,
    recommendations,
    reports,
    routing,
    visitors,
)
from clickmart.plans.warehouse import MART_MODELS, STAGING_MODELS, Warehouse, write_and_test
from clickmart.session import lasting_dir, new_run_dir
from clickmart.sources import handoff, lake, seeds, tables
from clickmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def published(spark: SparkSession, root: str, name: str, key: str | None = None) -> VersionedTable:
    """The lasting table `name` of the warehouse built from the raw tables under `root`."""
    return VersionedTable(spark, lasting_dir(spark, root, f"tables/{name}"), key)


# Staging -------------------------------------------------------------------

def stg_sales_order(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_sales_order


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_customers


def stg_store(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_store


def stg_location(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_location


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_products


# Marts ---------------------------------------------------------------------

def _mart(spark: SparkSession, root: str, name: str, key: str, sort: str | None = None) -> DataFrame:
    df = _wh(spark, root).model(name)
    table = write_and_test(df, published(spark, root, name), name, key)
    return table.orderBy(sort) if sort else table


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_customers", "customer_id")


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_date", "date_id", sort="date_full")


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_location", "location_id")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_products", "product_id")


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "dim_store", "store_id")


def fact_sales_order(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, root, "fact_sales_order", "SK_Fact_Sales")


def fact_sales_order_incremental(spark: SparkSession, root: str, split_epoch: int = config.INCREMENTAL_SPLIT_EPOCH) -> DataFrame:
    return incremental.two_run_fact(spark, root, new_run_dir(spark, "fact_sales_order_incremental"), split_epoch)


def incremental_skip_audit(spark: SparkSession, root: str) -> DataFrame:
    full = _wh(spark, root).fact_sales_order
    incr = fact_sales_order_incremental(spark, root)
    return incremental.skip_audit(full, incr)


def incremental_lookback_audit(spark: SparkSession, root: str, split_epoch: int = config.INCREMENTAL_SPLIT_EPOCH) -> DataFrame:
    early, full = incremental.facts_around(spark, root, split_epoch)
    return incremental.lookback_audit(early, full, new_run_dir(spark, "incremental_lookback_audit"))


def warehouse_key_tests(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    wh.publish(new_run_dir(spark, "warehouse_key_tests"))
    return wh.key_tests()


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    out = new_run_dir(spark, "star_schema")
    published = wh.publish(out)
    wh.key_tests().write.mode("overwrite").parquet(f"{out}/_key_tests")
    sizes = [
        published[m].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(m).alias("model"), "rows")
        for m in STAGING_MODELS + MART_MODELS
    ]
    result = sizes[0]
    for s in sizes[1:]:
        result = result.unionByName(s)
    return result


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    wh.publish(new_run_dir(spark, "fact_orphan_keys"))
    return quality.orphan_keys(
        wh.fact_sales_order,
        [
            ("dim_products", "product_id", wh.dim_products, "product_id"),
            ("dim_store", "store_id", wh.dim_store, "store_id"),
            ("dim_customers", "customer_id", wh.dim_customers, "customer_id"),
            ("dim_location", "location_id", wh.dim_location, "location_id"),
        ],
    )


def fact_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_fact_keys(_wh(spark, root).fact_sales_order)


# Reports -------------------------------------------------------------------

def revenue_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_store_month(_wh(spark, root).stg_sales_order)


def report_revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.report_revenue_by_store(wh.fact_sales_order, wh.dim_store)


def report_geography(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.report_geography(wh.fact_sales_order, wh.dim_location)


def report_time_trends(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.report_time_trends(wh.fact_sales_order, wh.dim_date)


def report_top_products(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.report_top_products(wh.fact_sales_order, wh.dim_products)


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.revenue_by_country_month(wh.fact_sales_order, wh.dim_location)


def revenue_by_currency_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_currency_day(_wh(spark, root).stg_sales_order)


def local_utc_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return reports.local_utc_date_mismatch(_wh(spark, root).stg_sales_order)


def fx_rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.fx_rate_coverage(wh.stg_sales_order, wh.fx)


def currency_token_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.currency_token_audit(wh.events, wh.fx)


def price_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_parse_audit(_wh(spark, root).events)


def repeat_checkout_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_checkout_orders(_wh(spark, root).events)


def order_header_ties(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_header_ties(_wh(spark, root).events)


def unknown_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.unknown_customer_orders(wh.stg_sales_order, wh.dim_customers)


def customer_revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.customer_revenue_summary(wh.fact_sales_order, wh.dim_customers)


def store_currency_mix(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.store_currency_mix(wh.stg_sales_order, wh.fx)


def product_interest_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.product_interest_vs_sales(wh.events, wh.stg_sales_order)


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return reports.crawl_coverage(wh.events, wh.product_ids_to_crawl, wh.crawl_product)


# Visitors ------------------------------------------------------------------

def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visitors.visitor_sessions(tables.shop_events(spark, root))


def recommendation_performance(spark: SparkSession, root: str) -> DataFrame:
    return visitors.recommendation_performance(tables.shop_events(spark, root))


def report_hourly_local_traffic(spark: SparkSession, root: str) -> DataFrame:
    return visitors.hourly_local_traffic(tables.shop_events(spark, root))


def campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return visitors.campaign_revenue(wh.events, wh.stg_sales_order)


def option_choices_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    return visitors.option_choices_vs_sales(tables.shop_events(spark, root))


def snapshot_customers(spark: SparkSession, root: str) -> DataFrame:
    """Brings the history of customers' email addresses up to date."""
    table = published(spark, root, "customer_history", history.USER)
    versions = history.address_versions(tables.shop_events(spark, root))
    return history.snapshot(versions, table, new_run_dir(spark, "snapshot_customers"))


def search_term_results(spark: SparkSession, root: str) -> DataFrame:
    return visitors.search_term_results(tables.shop_events(spark, root))


def link_visitor_identities(spark: SparkSession, root: str) -> DataFrame:
    return identities.link_visitor_identities(tables.shop_events(spark, root))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.related_products(tables.shop_events(spark, root))


def predict_buyers(spark: SparkSession, root: str, start: int = config.PREDICTION_START) -> DataFrame:
    return recommendations.predict_buyers(tables.shop_events(spark, root), start)


# Enrichment ----------------------------------------------------------------

def _publish_work_list(wh: Warehouse, out: str) -> DataFrame:
    """Replaces the crawl work list under `out`, as a table and as CSV."""
    found = wh.product_ids_to_crawl.select("product_id", "url").fillna("")
    written = VersionedTable(wh.spark, f"{out}/product_ids").commit(found)
    lake.write_headed_csv(written, f"{out}/product_ids_csv")
    return written


def _publish_ip_locations(wh: Warehouse, out: str) -> DataFrame:
    """Replaces the location hand-off under `out` and appends its rows to the
    ip_locations table there; returns this run's rows."""
    written = VersionedTable(wh.spark, f"{out}/ip_locations").commit(wh.ip_locations.select("ip", "country", "region", "city"))
    lake.write_headed_csv(written, f"{out}/ip_locations_csv")
    VersionedTable(wh.spark, f"{out}/ip_locations_table").append(written)
    return written


def product_ids_to_crawl(spark: SparkSession, root: str) -> DataFrame:
    return _publish_work_list(_wh(spark, root), lasting_dir(spark, root, "extraction"))


def ip_locations(spark: SparkSession, root: str) -> DataFrame:
    """Geolocates the event IPs, replaces the CSV hand-off and appends the rows
    to the ip_locations table."""
    return _publish_ip_locations(_wh(spark, root), lasting_dir(spark, root, "extraction"))


def rerun_extraction_outputs(
    spark: SparkSession, root: str, split_epoch: int = config.INCREMENTAL_SPLIT_EPOCH
) -> DataFrame:
    """Runs the work list and location jobs for the events before `split_epoch`,
    then for all, over the same outputs; returns each output's rows after each run."""
    out = new_run_dir(spark, "extraction_outputs")
    events = tables.shop_events(spark, root)
    for run, seen in ((1, events.where(F.col("time_stamp") < split_epoch)), (2, events)):
        wh = Warehouse(spark, root, events_override=seen)
        _publish_work_list(wh, out)
        _publish_ip_locations(wh, out)
        found = {
            "product_ids_csv": lake.read_headed_csv(spark, f"{out}/product_ids_csv"),
            "ip_locations_csv": lake.read_headed_csv(spark, f"{out}/ip_locations_csv"),
            "ip_locations_table": VersionedTable(spark, f"{out}/ip_locations_table").read(),
        }
        for name, rows in found.items():
            # Counted now: the next run replaces these files.
            rows.agg(F.lit(run).alias("run"), F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows")).write.mode(
                "append"
            ).parquet(f"{out}/_counts")
    return spark.read.parquet(f"{out}/_counts")


def crawl_product(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the table and the CSV of product records."""
    written = published(spark, root, "crawled_products").commit(_wh(spark, root).crawl_product)
    lake.write_headed_csv(written, lasting_dir(spark, root, "extraction/product_info_csv"))
    return written


def crawl_retry_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Replays the rounds, accumulating each round's records after the earlier
    ones and writing the ids still pending after the last round.

    Responses are classified once and written; every later step reads that
    narrow table instead of re-parsing pages.
    """
    out = new_run_dir(spark, "crawl_retry_rounds")
    crawl.classify_responses(tables.fetched_pages(spark, root)).write.mode("overwrite").parquet(
        f"{out}/_responses"
    )
    responses = spark.read.parquet(f"{out}/_responses")
    first = crawl.first_valid_round_of(responses)
    records = crawl.choose_records(responses).join(first, "product_id")
    records.write.mode("overwrite").partitionBy("first_valid").parquet(f"{out}/records")
    first.where(F.col("first_valid").isNull()).select("product_id").write.mode("overwrite").parquet(
        f"{out}/pending"
    )
    return crawl.rounds_of(first)


def crawl_pending_products(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return crawl.pending_products(wh.product_ids_to_crawl, wh.crawl_product)


def crawl_url_worklist(spark: SparkSession, root: str) -> DataFrame:
    return crawl.url_worklist(_wh(spark, root).product_ids_to_crawl.select("product_id"))


def page_object_extraction(spark: SparkSession, root: str) -> DataFrame:
    return crawl.page_object_extraction(tables.fetched_pages(spark, root))


def ip_range_disjoint_check(spark: SparkSession, root: str) -> DataFrame:
    return geo.range_issues(tables.ip_ranges(spark, root))


def ip_validity_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return geo.ip_validity_profile(wh.events, wh.ranges)


def events_by_country(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return profiling.events_by_country(wh.events, wh.ip_locations)


# Profiles ------------------------------------------------------------------

def distinct_ip_count(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_ip_count(tables.shop_events(spark, root))


def distinct_ip_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.distinct_ip_count_approx(tables.shop_events(spark, root))


def profile_event_nulls(spark: SparkSession, root: str) -> DataFrame:
    return profiling.event_nulls(tables.shop_events(spark, root))


def profile_event_distinct(spark: SparkSession, root: str) -> DataFrame:
    return profiling.event_distinct(tables.shop_events(spark, root))


def profile_event_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.event_distinct_approx(tables.shop_events(spark, root))


def daily_distinct_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.daily_distinct_devices_approx(tables.shop_events(spark, root))


def events_by_type_day(spark: SparkSession, root: str) -> DataFrame:
    return profiling.events_by_type_day(tables.shop_events(spark, root))


def top_ips_by_events(spark: SparkSession, root: str) -> DataFrame:
    return profiling.top_ips_by_events(tables.shop_events(spark, root))


def load_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.load_audit_counts(tables.event_docs(spark, root), tables.shop_events(spark, root))


# Loads and lake files ---------------------------------------------------------

def load_fx_seed(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "fx_seed")
    checked = seeds.check_fx_seed(tables.fx_rates(spark, root))
    checked.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def partition_events_by_type_day(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the event table partitioned by type and UTC day; returns each partition's rows."""
    place = lasting_dir(spark, root, "tables/events_by_type_day")
    table = VersionedTable(spark, place, partitions=lake.TYPE_AND_DAY)
    written = table.commit(lake.by_type_and_day(tables.shop_events(spark, root)))
    return lake.partition_counts(lake.read_by_type_and_day(written))


def event_doc_violations(spark: SparkSession, root: str) -> DataFrame:
    return conform.event_doc_violations(tables.event_docs(spark, root))


def load_events_validated(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the events table with the fitting lines and quarantines the rest."""
    work = f"{new_run_dir(spark, 'load_events')}/classified"
    conform.classify_for_load(tables.event_docs(spark, root)).write.parquet(work)
    loaded, rejected, counts = conform.split_load(spark.read.parquet(work))
    for name, rows in (("events_raw", loaded), ("rejected_event_lines", rejected)):
        table = published(spark, root, name)
        table.commit(rows)
        log.info("wrote %d rows to %s", table.rows_written, name)
    return published(spark, root, "event_load_counts").commit(counts)


def conform_event_docs(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_event_docs(tables.event_docs(spark, root))


def export_event_shards(spark: SparkSession, root: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Replaces the JSON-lines export of all event documents; returns each file's size."""
    docs = conform_event_docs(spark, root).drop("file_name", "line_no")
    out = lasting_dir(spark, root, "dataset_export/summary")
    return lake.write_jsonl_shards(docs, out, new_run_dir(spark, "export_event_shards"), rows_per_file)


def merge_event_exports(spark: SparkSession, root: str) -> DataFrame:
    """Builds the event table anew by merging all export files in order."""
    table = published(spark, root, "merged_events", exports.EVENT_KEY)
    return exports.merge_exports(conform_event_docs(spark, root), table, new_run_dir(spark, "merge_event_exports"), fresh=True)


def profile_doc_field_types(spark: SparkSession, root: str) -> DataFrame:
    return conform.profile_field_types(tables.event_docs(spark, root))


def route_arrived_files(spark: SparkSession, root: str) -> DataFrame:
    return routing.route_notices(tables.file_notices(spark, root))


def convert_handoff_csv(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "handoff_jsonl")
    rows, refused = handoff.convert_handoff_csv(tables.handoff_csv(spark, root))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    handoff.write_jsonl_per_file(written, f"{out}/jsonl")
    refused.write.mode("overwrite").parquet(f"{out}/refused")
    log.warning("refused %d files for short rows, listed in %s/refused", spark.read.parquet(f"{out}/refused").count(), out)
    return written


def load_handoff_tables(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the typed tables that the CSV hand-off files carry."""
    targets = {name: published(spark, root, name) for name in handoff.TARGETS}
    rejected = published(spark, root, "rejected_handoff_records")
    files = tables.handoff_csv(spark, root)
    return handoff.load_handoff_tables(files, targets, rejected, new_run_dir(spark, "load_handoff_tables"))


# Streams ---------------------------------------------------------------------

def stream_route_notices(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.streaming import jobs as streams

    return streams.stream_route_notices(spark, root, lasting_dir(spark, root, "stream_route_notices"))


def ingest_files_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.streaming import jobs as streams

    return streams.ingest_files_on_arrival(spark, root, lasting_dir(spark, root, "ingest_files_on_arrival"))


def stream_event_counts_by_type_day(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.streaming import jobs as streams

    return streams.stream_event_counts_by_type_day(spark, root, lasting_dir(spark, root, "stream_event_counts"))


def stream_checkout_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.streaming import jobs as streams

    return streams.stream_checkout_revenue_by_day(spark, root, lasting_dir(spark, root, "stream_checkout_revenue"))


def stream_fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.streaming import jobs as streams

    return streams.stream_fact_incremental(spark, root, lasting_dir(spark, root, "stream_fact_incremental"))


def stream_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.streaming import jobs as streams

    return streams.stream_abandoned_carts(spark, root, lasting_dir(spark, root, "stream_abandoned_carts"))


def refresh_from_raw_docs(spark: SparkSession, root: str) -> DataFrame:
    from clickmart.plans import refresh

    return refresh.refresh_from_raw_docs(spark, root, new_run_dir(spark, "refresh_from_raw_docs"))
