-- uses: box_messages
WITH costs AS (
    SELECT title_key(title) AS unified_title, first_int(f.year) AS year, max(budget::HUGEINT + greatest(marketing, 0)) AS cost
    FROM financials f
    WHERE budget > 0
    GROUP BY 1, 2
), totals AS (
    SELECT *,
           coalesce(last_value(CASE market WHEN 'domestic' THEN coalesce(gross, 0) END IGNORE NULLS) OVER so_far, 0)::HUGEINT
           + coalesce(last_value(CASE market WHEN 'international' THEN coalesce(gross, 0) END IGNORE NULLS) OVER so_far, 0)
               AS total
    FROM box_messages
    WINDOW so_far AS (PARTITION BY unified_title, year ORDER BY sent_at, update_id)
)
SELECT unified_title, year, cost::DECIMAL(38, 0) AS cost, update_id, sent_at, total::DECIMAL(38, 0) AS worldwide
FROM totals JOIN costs USING (unified_title, year)
WHERE total >= costs.cost
QUALIFY row_number() OVER (PARTITION BY unified_title, year ORDER BY sent_at, update_id) = 1
