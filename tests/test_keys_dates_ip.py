import datetime as dt

from pyspark.sql import functions as F

from clickmart.functions import dates, ids, ip, keys
from clickmart.operators import marts


def test_hash_key_examples(spark):
    row = spark.range(1).select(
        keys.joined_key(F.lit(100), F.lit(1)).alias("fact"),
        keys.joined_key(F.lit("Germany"), F.lit("Baden-Württemberg"), F.lit("Ulm"), null_as_empty=True).alias("place"),
        keys.joined_key(F.lit(7), F.lit("a@x.test")).alias("customer"),
        keys.joined_key(F.lit(7), F.lit(None).cast("string")).alias("null_part"),
        keys.joined_key(F.lit("x"), F.lit(None).cast("string"), F.lit("y"), null_as_empty=True).alias("empty_part"),
        keys.hash_key(F.lit("x||y")).alias("same"),
    ).first()
    assert row.fact == 4004885086316884282
    assert row.place == 7756268491020897762
    assert row.customer == 6080662891023933139
    assert row.null_part is None
    assert row.empty_part == row.same


def test_ids(spark):
    df = spark.createDataFrame([("100.0",), ("100",), ("2.5",), ("-2.5",), (None,)], "t string")
    got = [r.i for r in df.select(ids.number_text_to_id(F.col("t"), "t").alias("i")).collect()]
    assert got == [100, 100, 3, -3, None]
    df = spark.createDataFrame([("7",), ("+7",), ("",), ("7.0",), (" 7",), ("99999999999999999999",)], "t string")
    got = [r.i for r in df.select(ids.integer_text_or_null(F.col("t")).alias("i")).collect()]
    assert got == [7, 7, None, None, None, None]


def test_local_time_and_date_id(spark):
    df = spark.createDataFrame([("2019-10-16 1:30:00", 1571182200)], "t string, ts long")
    row = df.select(dates.parse_local_time(F.col("t")).alias("lt"), dates.epoch_to_date_id(F.col("ts")).alias("d")).first()
    assert row.lt == dt.datetime(2019, 10, 16, 1, 30)
    assert row.d == 20191015


def test_calendar_matches_python(spark):
    rows = marts.dim_date(spark).collect()
    assert len(rows) == 7670
    assert [r.date_full for r in rows] == sorted(r.date_full for r in rows)
    for r in rows[::97]:
        d = r.date_full
        assert r.date_id == int(d.strftime("%Y%m%d"))
        assert r.day_of_week == d.strftime("%A")
        assert r.is_weekend == (d.weekday() >= 5)
        assert r.week_of_year == int(d.strftime("%U"))
        assert r.quarter_number == f"Q{(d.month - 1) // 3 + 1}"
        assert r.year_month == d.replace(day=1) and r.year == d.replace(month=1, day=1)
        assert r.day_of_year == d.timetuple().tm_yday


def test_ip_kinds_and_numbers(spark):
    cases = [
        ("192.0.2.1", "ipv4", 3221225985),
        ("010.0.0.1", "ipv4", 167772161),
        ("192.0.2.256", "malformed", None),
        (" 192.0.2.1", "malformed", None),
        ("2001:db8::1", "ipv6", None),
        ("", "empty", None),
        (None, "null", None),
        ("junk", "malformed", None),
        ("1.2.3", "malformed", None),
    ]
    df = spark.createDataFrame(cases, "t string, kind string, n long")
    for r in df.select("kind", "n", ip.ip_kind(F.col("t")).alias("k"), ip.ipv4_number(F.col("t")).alias("m")).collect():
        assert (r.k, r.m) == (r.kind, r.n)
