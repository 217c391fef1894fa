WITH versions AS (
    SELECT DISTINCT bucket, name, generation FROM file_notices
), based AS (
    SELECT *, lower(string_split(name, '/')[-1]) AS base FROM versions
)
SELECT bucket, name, generation, base,
       CASE WHEN starts_with(base, 'ip_location_results') THEN 'ip_locations'
            WHEN starts_with(base, 'product_ids_to_crawl') THEN 'product_ids_to_crawl'
            WHEN starts_with(base, 'valid_product_ids') THEN 'crawl_product_id'
            WHEN starts_with(base, 'summary') THEN 'events_raw'
            WHEN starts_with(base, 'product_info') THEN 'crawl_product'
       END AS target_table,
       generation = max(generation) OVER (PARTITION BY bucket, name) AS latest
FROM based
