-- uses: film_takings
SELECT coalesce(d, 'all') AS decade, coalesce(band, 'all') AS budget_band, count(*) AS films,
       sum(worldwide)::DECIMAL(38, 0) AS worldwide_total,
       sum(production_budget)::DECIMAL(38, 0) AS budget_total,
       count(*) FILTER (production_budget > 0 AND worldwide >= production_budget) AS recouped_films
FROM (
    SELECT worldwide, production_budget, decade::VARCHAR AS d,
           CASE WHEN coalesce(production_budget, 0) = 0 THEN 'unknown'
                WHEN production_budget < 1000000 THEN 'low'
                WHEN production_budget < 20000000 THEN 'mid'
                WHEN production_budget < 100000000 THEN 'high'
                ELSE 'top' END AS band
    FROM film_takings
)
GROUP BY CUBE (d, band)
HAVING count(*) > 0
