"""Product page extraction: page bodies below are made up for the test."""

from pyspark.sql import functions as F

from clickmart.operators import crawl

SCHEMA = "product_id string, round int, tld string, attempt int, status int, html string"


def page(obj):
    return f"<html><script>var react_data = {obj};</script></html>"


def test_records_and_outcomes(spark):
    rows = [
        ("1", 1, "com", 1, 200, page('{"product_id": 99, "name": "Ring"}')),
        ("2", 1, "com", 1, 200, page("{product_id: 2, name: 'Band', qty: undefined,}")),
        ("3", 1, "com", 1, 200, page("{product_id: 3, name: 'A', url: 'https://x.test/a',}")),
        ("4", 1, "com", 1, 200, page('{"product_id": 4, "name": "Q", "qty": 0}')),
        ("5", 1, "com", 1, 200, page('{"product_id": 5, "name": "Q", "qty": "0"}')),
        ("6", 1, "com", 1, 200, page('{"product_id": 6, "name": ""}')),
        ("6", 1, "com", 2, 200, page('{"product_id": 0, "name": "x"}')),
        ("6", 1, "com", 3, 200, page('{"product_id": 6, "name": "x", "price": "abc"}')),
        ("6", 1, "com", 4, 404, None),
        ("6", 1, "com", 5, 200, "<html>no object</html>"),
        ("6", 2, "fr", 1, 200, page('{"product_id": 6, "name": "late"}')),
        ("7", 1, "de", 1, 200, page('{"product_id": 7, "name": "de"}')),
        ("7", 1, "com", 1, 200, page('{"product_id": 7, "name": "com"}')),
        ("8", 1, "com", 1, None, None),
        ("9", 1, "com", 1, 200, page("{product_id: 9, name: 'x' 'y'}")),
    ]
    fetched = spark.createDataFrame(rows, SCHEMA)
    rec = {r.product_id: r for r in crawl.crawl_product(fetched).collect()}
    assert set(rec) == {"1", "2", "3", "4", "5", "6", "7"}
    one = rec["1"]
    assert (one.price, one.min_price, one.max_price, one.qty, one.store_code, one.sku) == (0.0, 0.0, 0.0, 1, "glgb", "")
    assert rec["2"].qty == 1 and rec["2"].name == "Band"
    assert rec["3"].name == "A"
    assert rec["4"].qty == 1 and rec["5"].qty == 0
    assert rec["6"].name == "late"
    assert rec["7"].name == "com"

    outcomes = {
        (r.product_id, r.round, r.tld, r.attempt): (r.outcome, r.strict, r.page_product_id)
        for r in crawl.page_object_extraction(fetched).collect()
    }
    assert outcomes[("1", 1, "com", 1)] == ("valid", True, "99")
    assert outcomes[("2", 1, "com", 1)] == ("valid", False, "2")
    assert outcomes[("6", 1, "com", 1)][0] == "rejected"
    assert outcomes[("6", 1, "com", 2)][0] == "rejected"
    assert outcomes[("6", 1, "com", 3)][0] == "rejected"
    assert outcomes[("6", 1, "com", 4)] == ("http_error", None, None)
    assert outcomes[("6", 1, "com", 5)] == ("no_object", None, None)
    assert outcomes[("8", 1, "com", 1)] == ("no_response", None, None)
    assert outcomes[("9", 1, "com", 1)] == ("unparsable", None, None)

    rounds = [tuple(r) for r in crawl.crawl_retry_rounds(fetched).orderBy("round").collect()]
    # Products 1-9 are tried in round 1; 8 and 9 never succeed; 6 succeeds in round 2.
    assert rounds[:2] == [(1, 9, 6, 3), (2, 3, 1, 2)]
    assert rounds[-1][0] == 6 and rounds[-1][3] == 2


def test_work_list_first_sighting(spark):
    ev = spark.createDataFrame(
        [
            ("b", "view_product_detail", "10", None, "u-late", None, 5),
            ("a", "view_product_detail", "10", None, "u-first", None, 5),
            ("c", "view_product_detail", "10", None, "u-null", None, None),
            ("d", "add_to_cart_action", "", "11", "u-11", None, 7),
            ("e", "product_view_all_recommend_clicked", "99", "12", "cur", "ref-12", 1),
            ("f", "checkout_success", "13", None, "u-13", None, 1),
            ("g", "view_product_detail", "14", None, "", None, 1),
        ],
        "_id string, collection string, product_id string, viewing_product_id string, current_url string, "
        "referrer_url string, time_stamp long",
    ).withColumn("device_id", F.lit("d"))
    got = {r.product_id: r.url for r in crawl.product_ids_to_crawl(ev).collect()}
    assert got == {"10": "u-first", "11": "u-11", "12": "ref-12"}
    urls = crawl.url_worklist(spark.createDataFrame([("10",)], "product_id string")).collect()
    assert [(r.tld, r.priority) for r in urls] == [("fr", 1), ("com", 2), ("co.uk", 3), ("de", 4), ("ae", 5)]
    assert urls[2].url == "https://www.shop-co.uk.example/catalog/product/view/id/10"
