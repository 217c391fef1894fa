"""Business constants of the shop's warehouse.

Every value here is a parameter of the functions that use it; these are the
defaults the shop runs with.
"""

from __future__ import annotations

import datetime as _dt

# Event type of a completed order.
CHECKOUT = "checkout_success"

# Event types whose product reference is product_id (falling back to
# viewing_product_id) with the page in current_url.
PRODUCT_EVENT_TYPES = (
    "view_product_detail",
    "select_product_option",
    "select_product_option_quality",
    "add_to_cart_action",
    "product_detail_recommendation_visible",
    "product_detail_recommendation_noticed",
)

# The recommendation click: its product is viewing_product_id, its page the referrer.
RECOMMEND_CLICK_TYPE = "product_view_all_recommend_clicked"

ALL_PRODUCT_EVENT_TYPES = PRODUCT_EVENT_TYPES + (RECOMMEND_CLICK_TYPE,)

# Shop currency tokens (after removing direction marks and trimming) and the ISO
# code each stands for. The empty token means the shop's default, US dollars.
CURRENCY_TOKENS = {
    "€": "EUR",
    "£": "GBP",
    "CHF": "CHF",
    "kr": "SEK",
    "₺": "TRY",
    "￥": "JPY",
    "R$": "BRL",
    "AU $": "AUD",
    "SGD $": "SGD",
    "CAD $": "CAD",
    "$": "USD",
    "Kč": "CZK",
    "Ft": "HUF",
    "HKD $": "HKD",
    "zł": "PLN",
    "din.": "RSD",
    "₫": "VND",
    "kn": "HRK",
    "NZD $": "NZD",
    "MXN $": "MXN",
    "₹": "INR",
    "лв.": "BGN",
    "BOB Bs": "BOB",
    "COP $": "COP",
    "CRC ₡": "CRC",
    "USD $": "USD",
    "GTQ Q": "GTQ",
    "PEN S/.": "PEN",
    "DOP $": "DOP",
    "CLP": "CLP",
    "₱": "PHP",
    "Lei": "RON",
    "UYU": "UYU",
    "₲": "PYG",
    "د.ك.": "KWD",
    "": "USD",
}

# Currency used when a cart item carries no currency at all.
DEFAULT_CURRENCY = "USD"

# Storefronts the crawler tries, in priority order.
STOREFRONTS = ("fr", "com", "co.uk", "de", "ae")

# Product page address for a storefront and product id.
PRODUCT_URL_TEMPLATE = "https://www.shop-{tld}.example/catalog/product/view/id/{id}"

# The crawler gives up after this many rounds.
MAX_CRAWL_ROUNDS = 6

# Store code of a crawled product whose page names none.
DEFAULT_STORE_CODE = "glgb"

# Calendar span of the date dimension.
CALENDAR_START = _dt.date(2015, 1, 1)
CALENDAR_END = _dt.date(2035, 12, 31)

# Label of the unknown member of every dimension but the date.
NOT_DEFINED = "Not defined"

# Local-time mark used when the fact is empty.
EPOCH_MARK = _dt.datetime(1900, 1, 1, 0, 0, 0)

# Default split of the two-run incremental fact build: 2019-11-15 00:00:00 UTC.
INCREMENTAL_SPLIT_EPOCH = 1573776000

# File-name prefixes (of the lower-cased base name) and the table each routes to,
# in matching order.
ROUTE_PREFIXES = (
    ("ip_location_results", "ip_locations"),
    ("product_ids_to_crawl", "product_ids_to_crawl"),
    ("valid_product_ids", "crawl_product_id"),
    ("summary", "events_raw"),
    ("product_info", "crawl_product"),
)

# Product type values that mean "no type".
UNDEFINED_PRODUCT_TYPES = ("-1", "--_select_--")

# Collection values renamed in the product dimension.
COLLECTION_RENAMES = {"4380,6071": "3_&_5_stones"}

# A collection value that blanks out the gender of a product.
GENDER_BLANKING_COLLECTION = "False"

# Relative standard deviation asked of approximate distinct counts; 2% keeps
# the estimate well inside a 5% error bound.
APPROX_RSD = 0.01

# Buyers are predicted for the week from here on (2019-11-24 UTC).
PREDICTION_START = 1574553600
