"""Static lookup seeds, such as the currency-rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart import schemas


def check_fx_seed(fx: DataFrame) -> DataFrame:
    """The seed under its declared schema with each row's problems.

    problems: sorted codes among 'duplicate_code', 'not_iso' (not three
    upper-case ASCII letters) and 'not_positive' (null or not above zero).
    """
    typed = fx.select(
        F.col("currency_code").cast("string").alias("currency_code"),
        F.col("rate_to_usd").cast(schemas.FX_RATES["rate_to_usd"].dataType).alias("rate_to_usd"),
    )
    same_code = F.count(F.lit(1)).over(Window.partitionBy("currency_code"))
    problems = F.array_compact(
        F.array(
            F.when(same_code > 1, F.lit("duplicate_code")),
            F.when(~F.coalesce(F.col("currency_code").rlike(r"^[A-Z]{3}\z"), F.lit(False)), F.lit("not_iso")),
            F.when(F.col("rate_to_usd").isNull() | (F.col("rate_to_usd") <= 0), F.lit("not_positive")),
        )
    )
    return typed.select("currency_code", "rate_to_usd", F.array_sort(problems).alias("problems"))
