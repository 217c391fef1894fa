WITH events AS (
    SELECT DISTINCT ON (_id) * FROM shop_events WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN time_stamp - lag(time_stamp) OVER device <= 1800 THEN 0 ELSE 1 END AS opens
    FROM events WINDOW device AS (PARTITION BY device_id ORDER BY time_stamp, _id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY time_stamp, _id ROWS UNBOUNDED PRECEDING) AS visit
    FROM marked
), visits AS (
    SELECT device_id, min(time_stamp) AS started_at, max(time_stamp) AS ended_at, count(*) AS events,
        count(*) FILTER (WHERE collection = 'view_product_detail') AS product_views,
        count(*) FILTER (WHERE collection = 'add_to_cart_action') AS cart_adds,
        count(*) FILTER (WHERE collection = 'checkout_success') AS checkouts,
        (array_agg(current_url ORDER BY time_stamp, _id))[1] AS entry_url
    FROM numbered GROUP BY device_id, visit
)
SELECT *, CASE WHEN checkouts > 0 THEN 'checkout' WHEN cart_adds > 0 THEN 'cart'
    WHEN product_views > 0 THEN 'product' ELSE 'browse' END AS stage
FROM visits
