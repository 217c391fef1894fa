"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from clickmart.plans import jobs
from clickmart.plans.oracles import reference_sql

TABLES = ("shop_events", "event_docs", "ip_ranges", "fx_rates", "fetched_pages", "file_notices", "handoff_csv")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    df = getattr(jobs, name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
