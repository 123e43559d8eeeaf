-- uses: film_takings
SELECT unified_title, year, worldwide::DECIMAL(38, 0) AS worldwide, cost::DECIMAL(38, 0) AS cost,
       (worldwide - cost)::DECIMAL(38, 0) AS profit,
       CASE WHEN cost > 0 THEN (worldwide - cost) / cost END AS roi,
       rank() OVER (PARTITION BY year ORDER BY worldwide - cost DESC) AS year_rank
FROM (SELECT *, production_budget::HUGEINT + coalesce(marketing_spend, 0) AS cost FROM film_takings)
WHERE production_budget > 0 AND worldwide IS NOT NULL
