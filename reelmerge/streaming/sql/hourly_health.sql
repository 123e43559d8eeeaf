-- uses: arrivals
SELECT source, to_timestamp(floor(epoch_us(received_at) / 3600e6) * 3600) AS hour_start, count(*) AS updates,
       count(*) FILTER (NOT is_valid) AS bad_keys, count(DISTINCT (unified_title, year)) FILTER (is_valid) AS films,
       count(*) FILTER (delay_micros > 3600e6) AS late
FROM (
    SELECT *, title_key(title) AS unified_title, first_int(raw_year) AS year,
           title IS NOT NULL AND coalesce(year, 0) >= 1888 AS is_valid
    FROM arrivals
)
GROUP BY ALL
