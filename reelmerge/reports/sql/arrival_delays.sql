-- uses: arrivals
SELECT * EXCLUDE (delays),
       delays[(len(delays) + 1) // 2] AS median_delay,
       delays[(len(delays) * 95 + 99) // 100] AS p95_delay,
       delays[-1] AS max_delay
FROM (
    SELECT source, utc_day(received_at) AS received_date, count(*) AS updates, sum(copies - 1)::BIGINT AS replays,
           count(*) FILTER (delay_micros IS NULL) AS undated, count(*) FILTER (delay_micros > 3600e6) AS late,
           list(delay_micros / 1e6 ORDER BY delay_micros) FILTER (delay_micros IS NOT NULL) AS delays
    FROM arrivals
    GROUP BY ALL
)
