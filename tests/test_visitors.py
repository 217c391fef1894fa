"""Visitor reports against rows worked out by hand. All events are made up for the test."""

from decimal import Decimal

import pytest

from clickmart.operators import profiling, quality, visitors

FIELDS = (
    "_id string, collection string, device_id string, time_stamp bigint, local_time string, current_url string,"
    " utm_source string, utm_medium string, recommendation_product_id string, recommendation_clicked_position bigint,"
    " order_id string, cart_products array<struct<product_id bigint>>"
)
NAMES = [f.split()[0] for f in FIELDS.split(", ")]


@pytest.fixture(scope="module")
def make(spark):
    def events(*rows):
        return spark.createDataFrame([tuple(r.get(n) for n in NAMES) for r in rows], FIELDS)

    return events


def test_sessions_split_after_the_gap(make):
    view = {"_id": "1", "collection": "view_product_detail", "device_id": "d", "time_stamp": 100, "current_url": "a"}
    late = {"_id": "2", "collection": "add_to_cart_action", "device_id": "d", "time_stamp": 1900, "current_url": "b"}
    new = {"_id": "3", "collection": "listing", "device_id": "d", "time_stamp": 3701, "current_url": None}
    got = visitors.visitor_sessions(make(new, late, view, view, {"_id": "4", "device_id": "d"}, {"_id": "5", "time_stamp": 1}))
    assert sorted(map(tuple, got.collect())) == [
        ("d", 100, 1900, 2, 1, 1, 0, "a", "cart"),
        ("d", 3701, 3701, 1, 0, 0, 0, None, "browse"),
    ]


def test_buyers_bought_after_they_met_the_product(make):
    seen = {"collection": "product_detail_recommendation_visible", "recommendation_product_id": "7"}
    click = {"collection": "product_view_all_recommend_clicked", "recommendation_product_id": "7"}
    buy = {"collection": "checkout_success", "cart_products": [(7,), (8,)]}
    rows = [
        seen | {"_id": "1", "device_id": "a", "time_stamp": 10},
        click | {"_id": "2", "device_id": "a", "time_stamp": 30, "recommendation_clicked_position": 3},
        click | {"_id": "3", "device_id": "b", "time_stamp": 30, "recommendation_clicked_position": None},
        seen | {"_id": "4"},
        seen | {"_id": "5", "recommendation_product_id": ""},
        buy | {"_id": "6", "device_id": "a", "time_stamp": 10},
        buy | {"_id": "7", "device_id": "b", "time_stamp": 29},
    ]
    got = visitors.recommendation_performance(make(*rows, rows[0])).collect()
    assert [tuple(r) for r in got] == [("7", 2, 0, 2, 3.0, 2, 1)]


def test_unreadable_local_times_share_a_row(make):
    texts = ["2019-10-6 9:5:00", "2019-02-30 01:00:00", "2019-10-06 24:00:00", "2019-10-06 09:00:00\n", None, "soon"]
    rows = [{"_id": str(i), "collection": "checkout_success", "time_stamp": 1570320000 - 1, "local_time": t} for i, t in enumerate(texts)]
    got = {tuple(r) for r in visitors.hourly_local_traffic(make(*rows, rows[0])).collect()}
    assert got == {("Sunday", 9, 1, 1, 1), (None, None, 5, 5, 0)}


def test_orders_go_to_the_latest_campaign_in_time(spark, make):
    day = 86400
    buy = {"collection": "checkout_success", "device_id": "d"}
    visit = {"collection": "listing", "device_id": "d", "utm_source": "mail"}
    events = make(
        visit | {"_id": "1", "time_stamp": 0},
        visit | {"_id": "2", "time_stamp": 0, "utm_medium": "spring"},
        visit | {"_id": "3", "time_stamp": 5, "utm_source": "False"},
        buy | {"_id": "4", "order_id": "1", "time_stamp": 30 * day},
        buy | {"_id": "5", "order_id": "1.0", "time_stamp": 30 * day + 9},
        buy | {"_id": "6", "order_id": "2", "time_stamp": 30 * day + 1},
        buy | {"_id": "7", "order_id": "3", "device_id": None, "time_stamp": 1},
    )
    lines = spark.createDataFrame(
        [(1, Decimal("2.50")), (1, Decimal("1.00")), (2, None), (3, Decimal("4.00"))], "order_id bigint, revenue decimal(18,2)"
    )
    got = {tuple(r) for r in visitors.campaign_revenue(events, lines).collect()}
    assert got == {("mail", "spring", 1, Decimal("3.50")), (None, None, 2, Decimal("4.00"))}


def test_key_tests_and_distinct_values(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (None, "b"), (2, "b")], "k bigint, t string")
    assert {(r.test, r.failures) for r in quality.key_test_rows("m", df, "k").collect()} == {("not_null", 2), ("unique", 1)}
    assert {tuple(r) for r in quality.key_test_rows("m", df.limit(0), "k").select("failures", "passed").collect()} == {(0, True)}
    assert {tuple(r) for r in profiling.event_distinct(df).collect()} == {("k", 2), ("t", 2)}
    assert {tuple(r) for r in profiling.event_distinct(df.limit(0)).collect()} == {("k", 0), ("t", 0)}
