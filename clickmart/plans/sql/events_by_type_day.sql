SELECT collection,
       CASE WHEN time_stamp IS NULL THEN NULL
            ELSE DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INTEGER) END AS event_date,
       count(DISTINCT _id)::BIGINT AS events,
       count(DISTINCT device_id)::BIGINT AS devices,
       count(DISTINCT ip)::BIGINT AS ips
FROM shop_events
GROUP BY ALL
