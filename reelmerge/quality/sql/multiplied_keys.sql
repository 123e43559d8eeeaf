-- The merged rows are counted, not computed.
-- uses: keyed_rows, merged_rows
SELECT *
FROM (
    SELECT unified_title, year,
           count(*) FILTER (feed = 'critics') AS critics_rows,
           count(*) FILTER (feed = 'audience') AS audience_rows,
           count(*) FILTER (feed = 'box_domestic') AS box_domestic_rows,
           count(*) FILTER (feed = 'box_international') AS box_international_rows,
           count(*) FILTER (feed = 'financials') AS financials_rows
    FROM keyed_rows
    GROUP BY ALL
) JOIN (
    SELECT unified_title, year, count(*)::DECIMAL(38, 0) AS merged_rows FROM merged_rows GROUP BY ALL HAVING count(*) > 1
) USING (unified_title, year)
