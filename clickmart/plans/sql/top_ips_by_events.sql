WITH per_ip AS (
    SELECT ip, count(*) AS events,
           count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) AS bot_rows
    FROM shop_events GROUP BY ip
), total AS (SELECT count(*) AS n FROM shop_events)
SELECT CAST(row_number() OVER (ORDER BY events DESC, ip ASC) AS INTEGER) AS rank,
       ip, events::BIGINT AS events, events / (SELECT n FROM total) AS share, bot_rows::BIGINT AS bot_rows
FROM per_ip
WHERE ip IS NOT NULL
ORDER BY events DESC, ip ASC
LIMIT 20
