-- uses: resolved_rows
SELECT * EXCLUDE (delivery_date),
       CASE WHEN year IS NULL THEN 'year_missing' WHEN year < 1888 THEN 'year_before_1888' ELSE 'negative_budget' END AS reason
FROM resolved_rows
WHERE year IS NULL OR year < 1888 OR production_budget < 0
