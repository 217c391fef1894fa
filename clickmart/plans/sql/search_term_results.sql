WITH events AS (
    SELECT DISTINCT ON (_id) _id, device_id, time_stamp, collection,
        nullif(trim(regexp_replace(lower(key_search), '[\s\p{Z}]+', ' ', 'g')), '') AS term
    FROM shop_events
), followed AS (
    SELECT *, last_value(CASE WHEN term IS NOT NULL THEN {'id': _id, 'at': time_stamp} END IGNORE NULLS) OVER (
        PARTITION BY device_id ORDER BY time_stamp, _id ROWS UNBOUNDED PRECEDING) AS search
    FROM events WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
), results AS (
    SELECT search.id AS _id, bool_or(collection = 'view_product_detail') AS viewed,
        bool_or(collection = 'add_to_cart_action') AS added, bool_or(collection = 'checkout_success') AS bought
    FROM followed WHERE term IS NULL AND time_stamp - search.at <= 1800 GROUP BY ALL
)
SELECT term, count(*) AS searches, count(DISTINCT device_id) AS devices, count(*) FILTER (viewed) AS viewed,
    count(*) FILTER (added) AS added, count(*) FILTER (bought) AS bought,
    count(*) FILTER (NOT coalesce(viewed OR added OR bought, false)) AS dead_ends
FROM events LEFT JOIN results USING (_id) WHERE term IS NOT NULL GROUP BY term
