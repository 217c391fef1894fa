"""Persons, searches, related products, buyers and carts left behind. All events are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from clickmart.operators import identities, recommendations, visitors
from clickmart.plans import jobs

NAMES = (
    "_id collection device_id user_id_db email_address key_search product_id viewing_product_id current_url referrer_url"
).split()
FIELDS = ", ".join(f"{n} string" for n in NAMES) + ", time_stamp bigint"


@pytest.fixture(scope="module")
def make(spark):
    def events(*rows):
        values = [tuple(r.get(n) for n in [*NAMES, "time_stamp"]) for r in rows]
        return spark.createDataFrame(values, FIELDS)

    return events


def _persons(rows):
    """Every identifier's person, found by spreading the smallest one until nothing changes."""
    best = {i: i for r in rows for i in r}
    changed = True
    while changed:
        changed = False
        for r in rows:
            low = min((best[i] for i in r), default=None)
            for i in r:
                changed |= best[i] != low
                best[i] = low
    return best


def test_a_chain_of_events_joins_identifiers(make):
    rows = [
        {"device_id": "d1", "user_id_db": "7"},
        {"user_id_db": "7", "email_address": "A@x.example"},
        {"device_id": "d2", "email_address": "a@x.example  "},
        {"device_id": "a:b", "user_id_db": "", "email_address": " "},
        {},
    ]
    got = {tuple(r) for r in identities.link_visitor_identities(make(*rows, rows[0])).collect()}
    person = "device:d1"
    assert got == {
        ("device", "d1", person), ("device", "d2", person), ("user", "7", person), ("email", "a@x.example", person),
        ("device", "a:b", "device:a:b"),
    }


def test_persons_equal_a_plain_search(make):
    rng = random.Random(4)
    rows = [
        {n: f"{rng.randrange(60)}" for n in ("device_id", "user_id_db", "email_address") if rng.random() < 0.5}
        for _ in range(90)
    ] + [{"device_id": "shared", "user_id_db": f"u{i}"} for i in range(40)]
    kinds = {"device_id": "device", "user_id_db": "user", "email_address": "email"}
    expected = _persons([[f"{kinds[n]}:{v}" for n, v in r.items()] for r in rows])
    got = identities.link_visitor_identities(make(*rows)).collect()
    assert {f"{r.kind}:{r.value}": r.person_id for r in got} == expected
    assert len(got) == len(expected)


def test_steps_belong_to_the_last_search_before_them(make):
    view, cart, buy = ({"collection": c, "device_id": "d"} for c in ("view_product_detail", "add_to_cart_action", "checkout_success"))
    rows = [
        {"_id": "a", "device_id": "d", "time_stamp": 10, "key_search": " Gold \n RING"},
        view | {"_id": "b", "time_stamp": 10},
        {"_id": "c", "device_id": "d", "time_stamp": 10, "key_search": "pearl"},
        view | {"_id": "0", "time_stamp": 10},  # before both searches of its second
        cart | {"_id": "d", "time_stamp": 1810},
        buy | {"_id": "e", "time_stamp": 1811},  # a second too late
        {"_id": "f", "key_search": "gold ring"},
        {"_id": "g", "device_id": "d", "key_search": "  "},
    ]
    got = visitors.search_term_results(make(*rows, *rows)).collect()
    assert sorted(map(tuple, got)) == [("gold ring", 2, 1, 1, 0, 0, 1), ("pearl", 1, 1, 0, 1, 0, 0)]


def test_related_products_share_visitors(make):
    seen = {"a": "123", "b": "12", "c": "12", "d": "3", "e": "24"}
    rows = [
        {"_id": f"{d}{p}", "collection": "view_product_detail", "device_id": d, "product_id": p} for d, ps in seen.items() for p in ps
    ]
    click = {"collection": "product_view_all_recommend_clicked", "device_id": "a", "product_id": "9", "viewing_product_id": "1"}
    got = recommendations.related_products(make(*rows, rows[0], click, {"collection": "view_product_detail", "product_id": "1"}), most=2)
    assert sorted(map(tuple, got.collect())) == [
        ("1", 1, "2", 3, 3 / 4), ("1", 2, "3", 1, 1 / 4),
        ("2", 1, "1", 3, 3 / 4), ("2", 2, "4", 1, 1 / 4),
        ("3", 1, "1", 1, 1 / 4), ("3", 2, "2", 1, 1 / 5),
        ("4", 1, "2", 1, 1 / 4),
    ]


def test_long_selections_are_shared_out(make, monkeypatch):
    events = make(*[
        {"_id": f"{d}.{p}", "collection": "view_product_detail", "device_id": f"d{d}", "product_id": f"p{p}"}
        for d in range(1, 6) for p in range(0, 30, d)
    ])
    whole = sorted(map(tuple, recommendations.related_products(events).collect()))
    monkeypatch.setattr(recommendations, "PAIRS_PER_TASK", 100)
    shared = recommendations.related_products(events)
    assert sorted(map(tuple, shared.collect())) == whole and len(whole) == 300
    assert "hashpartitioning(a#" in (plan := shared._jdf.queryExecution().executedPlan().toString()) and ", 9), REPARTITION_BY_NUM" in plan


def test_pairs_that_cannot_be_listed_are_left_out_before_ranking(make):
    rng, most = random.Random(5), 3
    seen = {f"d{d}": {f"p{int(rng.paretovariate(0.6)) % 25}" for _ in range(rng.randrange(1, 9))} for d in range(80)} | {"e": {"x", "y"}}
    views = [(d, p) for d, ps in seen.items() for p in ps]
    odd = [(None, "p1"), ("d1", None), ("d2", ""), *views[:40]]
    events = make(*[
        {"_id": str(i), "collection": "view_product_detail", "device_id": d, "product_id": p} for i, (d, p) in enumerate(views + odd)
    ])
    visitors = {p: {d for d, ps in seen.items() if p in ps} for _, p in views}
    want = []
    for a, mine in visitors.items():
        shared = [(len(mine & other), len(mine | other), b) for b, other in visitors.items() if b != a and mine & other]
        ranked = sorted(shared, key=lambda s: (-s[0] / s[1], -s[0], s[2]))[:most]
        want += [(a, rank, b, both, both / either) for rank, (both, either, b) in enumerate(ranked, 1)]
    got = recommendations.related_products(events, most)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    moved = got._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1]
    assert "(similarity#" in moved and ">= lowest#" in moved


def test_buyers_outscore_others_and_later_events_change_nothing(spark):
    start, week = 10_000_000, recommendations.WEEK
    # Every third device puts things in its cart each week and buys in most weeks; others only look.
    rng, rows = random.Random(2), []
    for device in range(600):
        keen = device % 3 == 0
        for n in range(-5, 1):
            for kind, chance in (("listing", 0.9), ("add_to_cart_action", 0.9 * keen), ("checkout_success", 0.7 if keen else 0.02)):
                if rng.random() < chance:
                    rows.append((f"{device}.{n}.{kind}", kind, f"d{device}", start + n * week + rng.randrange(week)))
    events = spark.createDataFrame(rows, "_id string, collection string, device_id string, time_stamp bigint")
    before = events.where(F.col("time_stamp") < start)
    scores = {r.device_id: r.score for r in recommendations.predict_buyers(before.union(before), start).collect()}
    again = {r.device_id: r.score for r in recommendations.predict_buyers(events, start).collect()}
    assert scores.keys() == again.keys() == {r[2] for r in rows if r[3] < start}
    assert max(abs(scores[d] - again[d]) for d in scores) < 0.001
    buyers = {r[2] for r in rows if r[1] == "checkout_success" and r[3] >= start} & scores.keys()
    others = scores.keys() - buyers
    wins = sum((scores[b] > scores[o]) + (scores[b] == scores[o]) / 2 for b in buyers for o in others)
    assert wins / len(buyers) / len(others) > 0.8
    assert 0.8 < sum(scores.values()) / len(buyers) < 1.25
    nobody = recommendations.predict_buyers(events.where("collection = 'listing'"), start)
    assert {r.score for r in nobody.collect()} == {0.0}


def test_partitioned_events_keep_their_types(make, spark, tmp_path):
    kinds = ["", "=", "==x", "007", None, "a/b=c"]
    rows = [{"_id": f"{i}", "collection": k, "time_stamp": 86400 * i or None} for i, k in enumerate(kinds)]
    make(*rows, *rows).write.parquet(f"{tmp_path}/shop_events.parquet")
    for _ in range(2):  # a second run replaces the first one's rows
        got = jobs.partition_events_by_type_day(spark, str(tmp_path)).collect()
    assert {(r.collection, r.event_date and r.event_date.isoformat(), r.rows) for r in got} == {
        (k, f"1970-01-0{i + 1}" if i else None, 1) for i, k in enumerate(kinds)
    }
