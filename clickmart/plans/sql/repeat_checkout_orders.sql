SELECT CAST(round(CAST(order_id AS DOUBLE)) AS BIGINT) AS order_id,
       count(DISTINCT _id)::BIGINT AS checkout_events,
       count(DISTINCT store_id)::BIGINT AS stores,
       min(time_stamp) AS first_time_stamp,
       max(time_stamp) AS last_time_stamp
FROM shop_events
WHERE collection = 'checkout_success' AND order_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT _id) > 1 OR count(DISTINCT store_id) > 1
