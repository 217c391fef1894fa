"""Address history, option report and typed hand-off loads. All customers, carts and
file bodies are made up for the test."""

import random
from clickmart.operators import history
from clickmart.sources.versioned import VersionedTable

EVENTS = "_id string, collection string, time_stamp bigint, user_id_db string, email_address string"


def checkouts(spark, rows):
    return spark.createDataFrame([(i, "checkout_success", t, u, e) for i, t, u, e in rows], EVENTS)


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_address_that_returns_opens_a_new_version(spark):
    rows = [("a", 10, "7", "A@x"), ("b", 20, "7", "a@X"), ("c", 30, "7", None), ("d", 90_000, "7", "a@x"), ("d", 90_000, "7", "a@x")]
    rows += [("e", 200_000, "7", "a@x"), ("f", 5, "8", ""), ("g", None, "7", "z"), ("h", 1, "", "guest"), ("i", 5, "8", "b")]
    assert tuples(history.address_versions(checkouts(spark, rows))) == [
        (7, 1, "a@x", 10, 30, False),
        (7, 2, "Not defined", 30, 90_000, False),
        (7, 3, "a@x", 90_000, None, True),
        (8, 1, "", 5, 5, False),
        (8, 2, "b", 5, None, True),
    ]


def test_versions_match_a_walk_over_all_checkouts(spark):
    rng = random.Random(2)
    rows = [(f"{i:03}", rng.randrange(500_000), str(rng.randrange(3)), rng.choice("ab")) for i in range(200)]
    want = []
    for user in "012":
        last, found = None, []
        for _, t, _, email in sorted((r for r in rows if r[2] == user), key=lambda r: (r[1], r[0])):
            if email != last:
                found.append((email, t))
            last = email
        ends = [t for _, t in found[1:]] + [None]
        want += [(int(user), i, e, t, end, end is None) for i, ((e, t), end) in enumerate(zip(found, ends), 1)]
    assert tuples(history.address_versions(checkouts(spark, rows))) == sorted(want, key=str)


def test_the_snapshot_takes_late_rows_and_a_rerun_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", history.USER, buckets=4)
    rows = [("a", 10, "7", "x"), ("b", 30, "7", "y"), ("c", 10, "8", "z")]

    def run(rows, name):
        return tuples(history.snapshot(history.address_versions(checkouts(spark, rows)), table, f"{tmp_path}/{name}"))

    first = run(rows, 1)
    version = table.parts()[0].version
    assert run(rows, 2) == first and table.parts()[0].version == version
    late = run([*rows, ("d", 20, "7", "w")], 3)
    assert late == [(7, 1, "x", 10, 20, False), (7, 2, "w", 20, 30, False), (7, 3, "y", 30, None, True), (8, 1, "z", 10, None, True)]


FILES = {
    "out/Product_Info_1.csv": "product_id,name,price,qty\n1,,1.5e3,+2\n2,x, 1,1\n3,x,1,\n4,x,.5,99999999999999999999\n4,x,-.5,7\n",
    "ip_location_results.csv": "ip,country\n10.0.0.1,\n10.0.0.1,\n",
    "ip_location_results_2.csv": "ip,planet\n10.0.0.1,Mars\n",
    "product_ids_to_crawl.csv": "product_id,url\n5\n",
    "product_ids_to_crawl_2.csv": "url,product_id\nu,5\nu,5.0\n",
    "product_ids_to_crawl_3.csv": "",
    "other/notes.csv": "a\n1\n",
}
