-- uses: keyed_rows
SELECT feed, raw_year, year, coalesce(year >= 1888, false) AS is_valid, count(*) AS row_count
FROM keyed_rows WHERE raw_year IS NOT NULL GROUP BY ALL
