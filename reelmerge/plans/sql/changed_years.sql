-- uses: feed_rows=delivered_rows, unified_rows, complete_deliveries
WITH last_step AS (
    SELECT * FROM complete_deliveries WHERE next_date IS NULL
), earlier AS (
    SELECT * EXCLUDE (delivery_date) FROM unified_rows WHERE delivery_date = (SELECT previous_date FROM last_step)
), later AS (
    SELECT * EXCLUDE (delivery_date) FROM unified_rows WHERE delivery_date = (SELECT delivery_date FROM last_step)
), differing AS (
    (FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)
)
SELECT year,
       CASE WHEN old_count IS NULL THEN 'added'
            WHEN new_count IS NULL THEN 'removed'
            WHEN year IN (SELECT year FROM differing) THEN 'rewritten'
            ELSE 'kept' END AS action,
       coalesce(old_count, 0) AS old_rows,
       coalesce(new_count, 0) AS new_rows
FROM (SELECT year, count(*) AS old_count FROM earlier GROUP BY year)
FULL JOIN (SELECT year, count(*) AS new_count FROM later GROUP BY year) USING (year)
