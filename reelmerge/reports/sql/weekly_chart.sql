-- uses: box_messages
WITH weeks AS (
    SELECT unified_title, year, market, date_trunc('week', utc_day(sent_at))::DATE AS week_start,
           last(gross ORDER BY sent_at, update_id)::DECIMAL(38, 0) AS closing
    FROM box_messages
    WHERE gross IS NOT NULL
    GROUP BY ALL
)
SELECT market, w.week_start,
       (row_number() OVER (PARTITION BY market, w.week_start ORDER BY w.closing - p.closing DESC, unified_title, year))::INTEGER
           AS position,
       unified_title, year, w.closing::BIGINT AS closing_gross, w.closing - p.closing AS takings
FROM weeks w JOIN weeks p USING (unified_title, year, market)
WHERE p.week_start = w.week_start - 7
QUALIFY position <= 10
