"""Data-quality tests: key checks, relationships and duplicate keys.

Each test is an aggregate whose result is a handful of rows, so running a test
never brings table rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_test_rows(model: str, df: DataFrame, column: str) -> DataFrame:
    """not_null and unique test results for one key column.

    not_null failures: rows whose key is null. unique failures: distinct
    non-null values seen more than once.
    """
    seen = df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    found = seen.agg(
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("not_null"),
        F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("unique"),
    )
    tests = F.array(*[F.struct(F.lit(t).alias("test"), F.col(t).alias("failures")) for t in ("not_null", "unique")])
    return found.select(F.inline(tests)).select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        "test",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def key_tests(models: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Runs the not_null and unique tests for each (model, frame, key column)."""
    return reduce(DataFrame.unionByName, [key_test_rows(m, df, c) for m, df, c in models])


def orphan_keys(fact: DataFrame, dims: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Fact foreign keys with no row in their dimension.

    dims: (dimension name, fact column, dimension frame, dimension key). Fact
    keys are counted per value first, so only distinct values meet the
    dimension in the anti-join.
    """
    parts = []
    for name, fact_col, dim, dim_key in dims:
        counted = (
            fact.where(F.col(fact_col).isNotNull())
            .groupBy(F.col(fact_col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("fact_rows"))
        )
        parents = dim.select(F.col(dim_key).alias("key_value")).where(F.col("key_value").isNotNull())
        parts.append(
            counted.join(parents, "key_value", "left_anti").select(
                F.lit(name).alias("dimension"),
                F.col("key_value").cast("long").alias("key_value"),
                F.col("fact_rows").cast("long").alias("fact_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_fact_keys(fact: DataFrame) -> DataFrame:
    """Surrogate keys held by more than one fact row, with their currencies."""
    return (
        fact.where(F.col("SK_Fact_Sales").isNotNull())
        .groupBy("SK_Fact_Sales")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("order_id").alias("order_id"),
            F.min("product_id").alias("product_id"),
            F.array_sort(F.collect_set("currency_code")).alias("currency_codes"),
        )
        .where(F.col("occurrences") > 1)
        .select(
            "SK_Fact_Sales",
            F.col("occurrences").cast("long").alias("occurrences"),
            "order_id",
            "product_id",
            "currency_codes",
        )
    )
