-- uses: box_messages
WITH updates AS (
    SELECT *, utc_day(sent_at) AS day FROM box_messages
), calendar AS (
    SELECT unified_title, year, market, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
    FROM updates
    GROUP BY unified_title, year, market
), totals AS (
    SELECT unified_title, year, market, report_date, last(gross ORDER BY sent_at, update_id) AS total_gross,
           count(*) FILTER (day = report_date) AS update_count
    FROM calendar JOIN updates USING (unified_title, year, market)
    WHERE day <= report_date
    GROUP BY ALL
)
SELECT * EXCLUDE (update_count),
       total_gross::DECIMAL(38, 0) - lag(total_gross) OVER (PARTITION BY unified_title, year, market ORDER BY report_date)
           AS takings,
       update_count
FROM totals
