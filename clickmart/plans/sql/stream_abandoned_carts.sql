WITH carts AS (
    SELECT DISTINCT ON (device_id) device_id, time_stamp AS added_at,
        CASE WHEN product_id <> '' THEN product_id ELSE viewing_product_id END AS product_id, user_id_db
    FROM shop_events
    WHERE collection = 'add_to_cart_action' AND device_id IS NOT NULL AND time_stamp IS NOT NULL
    ORDER BY device_id, time_stamp DESC, _id DESC
)
SELECT * FROM carts
WHERE added_at + 86400 <= (SELECT max(time_stamp) FROM shop_events)
  AND NOT EXISTS (
    FROM shop_events e
    WHERE e.collection = 'checkout_success' AND e.device_id = carts.device_id
      AND e.time_stamp BETWEEN added_at AND added_at + 86400)
