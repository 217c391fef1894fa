WITH refs AS (
    SELECT CASE WHEN collection = 'product_view_all_recommend_clicked' THEN viewing_product_id
                WHEN product_id IS NULL OR product_id = '' THEN viewing_product_id
                ELSE product_id END AS pid,
           CASE WHEN collection = 'product_view_all_recommend_clicked' THEN referrer_url
                ELSE current_url END AS url
    FROM shop_events
    WHERE collection IN ('view_product_detail', 'select_product_option', 'select_product_option_quality',
                         'add_to_cart_action', 'product_detail_recommendation_visible',
                         'product_detail_recommendation_noticed', 'product_view_all_recommend_clicked')
), ids AS (
    SELECT DISTINCT pid FROM refs WHERE pid IS NOT NULL AND pid <> '' AND url IS NOT NULL AND url <> ''
), fronts(tld, priority) AS (
    VALUES ('fr', 1), ('com', 2), ('co.uk', 3), ('de', 4), ('ae', 5)
)
SELECT pid AS product_id, tld, CAST(priority AS INTEGER) AS priority,
       'https://www.shop-' || tld || '.example/catalog/product/view/id/' || pid AS url
FROM ids, fronts
