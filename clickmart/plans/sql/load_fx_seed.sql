SELECT currency_code,
       CAST(rate_to_usd AS DECIMAL(18,9)) AS rate_to_usd,
       list_sort(list_filter([
           CASE WHEN count(*) OVER (PARTITION BY currency_code) > 1 THEN 'duplicate_code' END,
           CASE WHEN NOT coalesce(regexp_full_match(currency_code, '[A-Z]{3}'), false) THEN 'not_iso' END,
           CASE WHEN rate_to_usd IS NULL OR rate_to_usd <= 0 THEN 'not_positive' END
       ], lambda x: x IS NOT NULL)) AS problems
FROM fx_rates
