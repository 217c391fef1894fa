"""Streams over growing tables, first incremental loads, hand-off files and page repair."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clickmart.functions import ip, pages
from clickmart.operators import crawl, incremental
from clickmart.sources import handoff


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, doc string")


def test_first_incremental_run_keeps_lines_without_local_time(spark, tmp_path):
    rows = [("a", None), ("b", dt.datetime(2019, 11, 1))]
    lines = spark.createDataFrame(rows, "SK_Fact_Sales string, local_time timestamp_ntz")
    table = incremental.VersionedTable(spark, f"{tmp_path}/fact", incremental.FACT_KEY)
    assert incremental.incremental_run(table, lines).count() == 2
    later = spark.createDataFrame([("b", dt.datetime(2019, 11, 2)), ("c", None)], lines.schema)
    assert sorted(r[0] for r in incremental.incremental_run(table, later).collect()) == ["a", "b"]


def test_a_lookback_takes_late_lines(spark, tmp_path):
    def fact(*rows):
        columns = "SK_Fact_Sales string, order_id int, product_id int, currency_code string, local_time timestamp_ntz"
        return spark.createDataFrame([(k, i, i, "USD", d and dt.datetime(2019, 11, d)) for k, i, d in rows], columns)

    early = fact(("a", 1, 10))
    full = fact(("a", 1, 9), ("b", 2, 11), ("c", 3, 5), (None, 4, 10), ("e", 5, None))
    got = incremental.lookback_audit(early, full, f"{tmp_path}/audit", (0, 1, 7)).collect()
    # "c" came five days late, "a" has another time by now, and "e" has none.
    assert [tuple(r) for r in got] == [(0, 1, 2, 3, 1), (1, 2, 3, 2, 1), (7, 4, 4, 1, 0)]


def test_unreadable_commit_log_stops_the_run(spark, tmp_path):
    table = incremental.VersionedTable(spark, f"{tmp_path}/fact")
    log = tmp_path / "fact" / "_current"
    log.mkdir(parents=True)
    (log / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        table.read()


def test_hand_off_rows_may_start_with_an_empty_cell(spark, tmp_path):
    body = '﻿ip,country\r\n,"a, ""b"""\r\n10.0.0.1,\r\n\r\n10.0.0.2,x,extra\r\n'
    files = spark.createDataFrame([("good.csv", body), ("short.csv", "a,b\n1\n2,3\n")], "file_name string, body string")
    rows, refused = handoff.convert_handoff_csv(files)
    want = [{"ip": "", "country": 'a, "b"'}, {"ip": "10.0.0.1", "country": ""}, {"ip": "10.0.0.2", "country": "x"}]
    assert [(r.row_no, r.record) for r in rows.orderBy("row_no").collect()] == list(enumerate(want, 1))
    assert [tuple(r) for r in refused.collect()] == [("short.csv", 1)]
    handoff.write_jsonl_per_file(rows, f"{tmp_path}/jsonl")
    text = spark.read.text(f"{tmp_path}/jsonl").collect()
    assert sorted(json.loads(r.value)["ip"] for r in text) == ["", "10.0.0.1", "10.0.0.2"]


def test_long_quoted_text_in_a_loose_object_parses(spark):
    text = "{name: '" + "x" * 100_000 + "', id: undefined,}"
    fixed = spark.createDataFrame([(text,)], "t string").select(pages.repair_loose(F.col("t")).alias("f"))
    parsed = fixed.select(pages.parse_text(F.col("f"), loose=True).alias("m")).first().m
    assert len(parsed["name"]) == 100_000 and parsed["id"] is None


def test_answered_page_without_a_body_has_no_object(spark):
    page = spark.createDataFrame(
        [("1", 1, "fr", 1, 200, None)],
        "product_id string, round int, tld string, attempt int, status int, html string",
    )
    assert crawl.page_object_extraction(page).first().outcome == "no_object"


def test_address_with_a_line_break_is_not_valid(spark):
    df = spark.createDataFrame([("10.0.0.1\n",), ("10.0.0.1",)], "ip string")
    assert [r[0] for r in df.select(ip.ip_kind(F.col("ip"))).collect()] == ["malformed", "ipv4"]


def test_pages_may_repeat_keys_whatever_ran_before(spark):
    page = """<script>var react_data = {"product_id": 1, "name": "Ring", "a": {"b": 1, "b": 2}};</script>"""
    fetched = spark.createDataFrame(
        [("1", 1, "fr", 1, 200, page)],
        "product_id string, round int, tld string, attempt int, status int, html string",
    )
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert crawl.page_object_extraction(fetched).first().outcome == "valid"
