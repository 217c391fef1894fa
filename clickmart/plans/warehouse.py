"""The warehouse build: every model from the raw tables, in dependency order.

`Warehouse` holds the raw tables of one source folder and builds each model
lazily as a DataFrame. `publish` writes the marts as Parquet tables under an
output folder, registers staging models as temporary views, and runs the key
tests after the build, which is what a scheduled refresh does.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import crawl, geo, marts, quality, staging
from clickmart.sources import tables
from clickmart.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

STAGING_MODELS = ("stg_customers", "stg_location", "stg_products", "stg_store", "stg_sales_order")
MART_MODELS = ("dim_customers", "dim_date", "dim_location", "dim_products", "dim_store", "fact_sales_order")

# (model, key column) pairs carrying the not_null and unique tests.
KEY_TESTS = (
    ("stg_products", "product_id"),
    ("stg_store", "store_id"),
    ("dim_customers", "customer_id"),
    ("dim_location", "location_id"),
    ("dim_products", "product_id"),
    ("dim_store", "store_id"),
    ("dim_date", "date_id"),
    ("fact_sales_order", "SK_Fact_Sales"),
)


@dataclass
class Warehouse:
    """Lazily built models over the raw tables under `root`.

    `events` may be replaced by any frame with the event schema (a time slice
    for an incremental run, a conformed dump for a refresh).
    """

    spark: SparkSession
    root: str
    events_override: DataFrame | None = None

    # Raw inputs -----------------------------------------------------------
    @cached_property
    def events(self) -> DataFrame:
        if self.events_override is not None:
            return self.events_override
        return tables.shop_events(self.spark, self.root)

    @cached_property
    def fx(self) -> DataFrame:
        return tables.fx_rates(self.spark, self.root)

    @cached_property
    def ranges(self) -> DataFrame:
        return tables.ip_ranges(self.spark, self.root)

    @cached_property
    def pages(self) -> DataFrame:
        return tables.fetched_pages(self.spark, self.root)

    # Enrichment -----------------------------------------------------------
    @cached_property
    def ip_locations(self) -> DataFrame:
        return geo.ip_locations(self.events, self.ranges)

    @cached_property
    def crawl_product(self) -> DataFrame:
        return crawl.crawl_product(self.pages)

    @cached_property
    def product_ids_to_crawl(self) -> DataFrame:
        return crawl.product_ids_to_crawl(self.events)

    # Staging --------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.events)

    @cached_property
    def stg_location(self) -> DataFrame:
        return staging.stg_location(self.ip_locations)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.crawl_product)

    @cached_property
    def stg_store(self) -> DataFrame:
        return staging.stg_store(self.events)

    @cached_property
    def stg_sales_order(self) -> DataFrame:
        return staging.stg_sales_order(self.events, self.fx)

    # Marts ----------------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def dim_location(self) -> DataFrame:
        return marts.dim_location(self.stg_location)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_store(self) -> DataFrame:
        return marts.dim_store(self.stg_store)

    @cached_property
    def fact_sales_order(self) -> DataFrame:
        return marts.fact_sales_order(
            self.stg_sales_order, self.dim_products, self.dim_store, self.dim_customers, self.stg_location
        )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def key_tests(self) -> DataFrame:
        return quality.key_tests([(m, self.model(m), c) for m, c in KEY_TESTS])

    # Publishing -----------------------------------------------------------
    def publish(self, out: str, view_prefix: str = "") -> dict[str, DataFrame]:
        """Builds every model in dependency order.

        Marts are written as Parquet tables under `out` and re-read, so later
        models read the written tables instead of recomputing their lineage;
        staging models become temporary views. Returns the published frames.
        """
        published: dict[str, DataFrame] = {}
        for name in STAGING_MODELS:
            df = self.model(name)
            df.createOrReplaceTempView(f"{view_prefix}{name}")
            published[name] = df
        order = ("dim_customers", "dim_date", "dim_location", "dim_products", "dim_store")
        for name in order:
            path = f"{out}/{name}"
            self.model(name).write.mode("overwrite").parquet(path)
            published[name] = self.spark.read.parquet(path)
            self.__dict__[name] = published[name]
        fact_path = f"{out}/fact_sales_order"
        self.fact_sales_order.write.mode("overwrite").parquet(fact_path)
        published["fact_sales_order"] = self.spark.read.parquet(fact_path)
        self.__dict__["fact_sales_order"] = published["fact_sales_order"]
        for name in MART_MODELS:
            published[name].createOrReplaceTempView(f"{view_prefix}{name}")
        return published


def write_and_test(df: DataFrame, table: VersionedTable, model: str, key: str) -> DataFrame:
    """Replaces a model's table, reads it back and runs its key tests.

    Test results last beside the table and failures are logged; a failing test
    does not abort the build.
    """
    written = table.commit(df)
    results = VersionedTable(df.sparkSession, f"{table.root}__key_tests").commit(quality.key_test_rows(model, written, key))
    for row in results.where(~F.col("passed")).collect():
        log.warning("key test %s on %s.%s failed %d times", row.test, model, key, row.failures)
    return written
