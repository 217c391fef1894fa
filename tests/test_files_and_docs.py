"""Routing, hand-off CSV, IP range checks and document checks. File names,
bodies and documents are made up for the test."""

import random

from pyspark.sql import functions as F

from clickmart.operators import geo
from clickmart.sources import handoff


def test_handoff_csv(spark):
    good = '\ufeffid,name,note\r\n1,"a, b","say ""hi"""\r\n\r\n2,,"two\nlines",extra\n'
    short = "id,name\n1,x\n2\n"
    files = spark.createDataFrame([("good.csv", good), ("short.csv", short)], "file_name string, body string")
    rows, refused = handoff.convert_handoff_csv(files)
    got = sorted((r.file_name, r.row_no, dict(r.record)) for r in rows.collect())
    assert got == [
        ("good.csv", 1, {"id": "1", "name": "a, b", "note": 'say "hi"'}),
        ("good.csv", 2, {"id": "2", "name": "", "note": "two\nlines"}),
    ]
    assert [r.file_name for r in refused.collect()] == ["short.csv"]


def test_a_header_may_name_a_column_twice(spark):
    files = spark.createDataFrame([("a.csv", "id,x,id\n1,2,3\n"), ("b.csv", "id\n7\n")], "file_name string, body string")
    rows, _ = handoff.convert_handoff_csv(files)
    assert sorted((r.file_name, r.record) for r in rows.collect()) == [("a.csv", {"x": "2", "id": "3"}), ("b.csv", {"id": "7"})]


def test_range_issues_against_brute_force(spark):
    rng = random.Random(7)
    ranges = []
    start = 0
    for _ in range(60):
        start += rng.randint(1, 200_000)
        ranges.append((start, start + rng.randint(0, 150_000)))
    ranges += [(5, 3), (-1, 10), (4294967290, 4294967300)]
    df = spark.createDataFrame(ranges, "ip_from long, ip_to long").withColumn("country", F.lit("c")).withColumn(
        "region", F.lit("r")
    ).withColumn("city", F.lit("t"))
    got = sorted(tuple(r) for r in geo.range_issues(df).collect())
    expected = []
    for i, (a, b) in enumerate(ranges):
        if a > b:
            expected.append((a, b, "reversed", None))
        if min(a, b) < 0 or max(a, b) > 4294967295:
            expected.append((a, b, "out_of_range", None))
        if a <= b:
            lo, hi = max(a, 0), min(b, 4294967295)
            others = [
                c for j, (c, d) in enumerate(ranges)
                if j != i and c <= d and lo <= hi and max(c, 0) <= hi and lo <= min(d, 4294967295)
            ]
            if others:
                expected.append((a, b, "overlap", min(others)))
    assert got == sorted(expected)


def test_locate_against_brute_force(spark):
    rng = random.Random(3)
    ranges, start = [], 3_000_000_000
    for k in range(40):
        start += rng.randint(1, 90_000)
        end = start + rng.randint(0, 200_000)
        ranges.append((start, end, f"c{k}", "r", "t"))
        start = end
    addrs = [rng.randint(3_000_000_000, start + 10) for _ in range(300)]
    texts = [f"{n >> 24}.{(n >> 16) & 255}.{(n >> 8) & 255}.{n & 255}" for n in addrs]
    ev = spark.createDataFrame([(t,) for t in texts + ["2001:db8::1", "junk", None, " 1.2.3.4"]], "ip string")
    rdf = spark.createDataFrame(ranges, "ip_from long, ip_to long, country string, region string, city string")
    got = {r.ip: r.country for r in geo.ip_locations(ev, rdf).collect()}
    for t, n in zip(texts, addrs):
        hit = [c for a, b, c, _, _ in ranges if a <= n <= b]
        assert got[t] == (hit[0] if hit else "-")
    assert got["2001:db8::1"] == "-"
    assert "junk" not in got and " 1.2.3.4" not in got
