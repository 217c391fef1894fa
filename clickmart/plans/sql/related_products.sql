WITH seen AS (
    SELECT DISTINCT device_id,
        CASE WHEN collection = 'product_view_all_recommend_clicked' OR coalesce(product_id, '') = ''
            THEN viewing_product_id ELSE product_id END AS pid
    FROM shop_events
    WHERE device_id IS NOT NULL
      AND collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                         'add_to_cart_action', 'product_detail_recommendation_visible',
                         'product_detail_recommendation_noticed', 'product_view_all_recommend_clicked')
), visits AS (
    SELECT *, count(*) OVER (PARTITION BY pid) AS size FROM seen WHERE pid <> ''
), pairs AS (
    SELECT a.pid AS product_id, b.pid AS related_product_id, count(*) AS shared_visitors,
        count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.device_id = b.device_id AND a.pid <> b.pid GROUP BY ALL
)
SELECT product_id, row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, shared_visitors DESC, related_product_id) AS rank,
    related_product_id, shared_visitors, similarity
FROM pairs QUALIFY rank <= 10
