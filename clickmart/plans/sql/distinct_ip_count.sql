SELECT count(DISTINCT ip)::BIGINT AS distinct_ips,
       count(*) FILTER (WHERE ip IS NULL)::BIGINT AS null_rows,
       count(*)::BIGINT AS rows
FROM shop_events
