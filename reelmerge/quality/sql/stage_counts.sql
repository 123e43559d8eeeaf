-- uses: keyed_rows, merged_rows
WITH staged AS (
    SELECT feed AS stage, unified_title, year FROM keyed_rows
    UNION ALL
    SELECT 'merged', unified_title, year FROM merged_rows
    UNION ALL
    SELECT CASE WHEN year IS NULL OR year < 1888 THEN 'rejected_year'
                WHEN production_budget < 0 THEN 'rejected_budget'
                ELSE 'published' END,
           unified_title, year
    FROM merged_rows
), stages AS (
    SELECT unnest(['critics', 'audience', 'box_domestic', 'box_international', 'financials',
                   'merged', 'rejected_year', 'rejected_budget', 'published']) AS stage
)
SELECT s.stage, count(r.stage) AS row_count,
       count(DISTINCT (unified_title, year)) FILTER (unified_title IS NOT NULL AND year IS NOT NULL) AS key_count,
       count(r.stage) FILTER (unified_title IS NULL OR year IS NULL) AS unkeyed_rows
FROM stages s LEFT JOIN staged r ON r.stage = s.stage
GROUP BY s.stage
