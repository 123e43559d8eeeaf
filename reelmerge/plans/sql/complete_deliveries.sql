-- The dates on which all five feeds arrived, each with the complete delivery before and after it.
SELECT delivery_date,
       lag(delivery_date) OVER (ORDER BY delivery_date) AS previous_date,
       lead(delivery_date) OVER (ORDER BY delivery_date) AS next_date
FROM (
    SELECT delivery_date
    FROM csv_lines
    WHERE feed IN ('critics', 'box_domestic', 'box_international', 'financials')
      AND delivery_date IN (SELECT delivery_date FROM audience_files)
    GROUP BY delivery_date
    HAVING count(DISTINCT feed) = 4
)
