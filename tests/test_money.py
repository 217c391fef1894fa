from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickmart.functions import money

PRICES = [
    ("1.234,50", Decimal("1234.50")),
    ("1 234,50", Decimal("1234.50")),
    ("1\u00a0234,50", Decimal("1234.50")),
    ("1,234.50", Decimal("1234.50")),
    ("1'234.50", Decimal("1234.50")),
    ("1,23,456.00", Decimal("123456.00")),
    ("0,99", Decimal("0.99")),
    ("-5.00", Decimal("-5.00")),
    ("12,345", None),
    ("1500", None),
    ("12.5", None),
    ("12.345", None),
    ("12.50 ", None),
    ("", None),
    (None, None),
    ("61\u066b00", None),
    ("1 234.50", None),
    ("$5.00", None),
]


def test_locale_prices(spark):
    df = spark.createDataFrame(PRICES, "raw string, expected decimal(19,2)")
    got = df.select("expected", money.parse_locale_price(F.col("raw")).alias("got")).collect()
    for row, (raw, _) in zip(got, PRICES):
        assert row.got == row.expected, raw


CURRENCIES = [
    ("€", "EUR"),
    ("\u200e€", "EUR"),
    (" kr ", "SEK"),
    ("$", "USD"),
    ("￥", "JPY"),
    ("¥", "¥"),
    ("", "USD"),
    (None, "USD"),
    (" XYZ\u200f", " XYZ\u200f"),
    ("د.ك.", "KWD"),
]


def test_currency_tokens(spark):
    df = spark.createDataFrame(CURRENCIES, "raw string, expected string")
    for row in df.select("expected", money.currency_to_iso(F.col("raw")).alias("got")).collect():
        assert row.got == row.expected


def test_unit_usd_rounds_once(spark):
    # 1 x 0.0049996 must give 0.00, not 0.01 from a double rounding.
    row = spark.sql("select 1.00 p, cast(0.0049996 as decimal(18,9)) r").select(
        money.unit_usd(F.col("p").cast("decimal(19,2)"), F.col("r")).alias("u"),
        money.unit_usd(F.lit(None).cast("decimal(19,2)"), F.col("r")).alias("zero"),
        money.unit_usd(F.col("p").cast("decimal(19,2)"), F.lit(None)).alias("no_rate"),
    ).first()
    assert row.u == Decimal("0.00")
    assert row.zero == Decimal("0.00")
    assert row.no_rate is None


@pytest.mark.parametrize(
    "revenue,qty,expected",
    [
        ("4915.90", 4, "1228.975000000"),
        ("10.00", 3, "3.333333333"),
        ("20.00", 3, "6.666666667"),
        ("-20.00", 3, "-6.666666667"),
        ("1.00", 0, None),
    ],
)
def test_weighted_price(spark, revenue, qty, expected):
    row = spark.sql(f"select cast({revenue} as decimal(38,2)) r, cast({qty} as bigint) q").select(
        money.weighted_price(F.col("r"), F.col("q")).alias("p")
    ).first()
    assert row.p == (Decimal(expected) if expected else None)


def test_divide_round_exact(spark):
    # Half a cent rounds away from zero however many orders share the revenue.
    n = 20_000_000_000
    row = spark.sql(f"select cast(100000000.05 as decimal(38,2)) r, cast(2 as bigint) two, cast({n} as bigint) n").select(
        money.divide_round(F.col("r"), F.col("two")).alias("half"),
        money.divide_round(F.lit(Decimal("-0.05")).cast("decimal(38,2)"), F.lit(2)).alias("neg"),
        money.divide_round(F.col("r"), F.lit(0)).alias("zero"),
    ).first()
    assert row.half == Decimal("50000000.03")
    assert row.neg == Decimal("-0.03")
    assert row.zero is None


def test_price_outcomes(spark):
    df = spark.createDataFrame([("1.234,50",), ("  ",), (None,), ("abc",), (" ",)], "p string")
    got = [r.o for r in df.select(money.price_outcome(F.col("p")).alias("o")).collect()]
    assert got == ["parsed", "empty", "empty", "unparsed", "empty"]
