-- uses: film_rows
WITH amounts AS (
    SELECT unified_title, year, measure, amount
    FROM film_rows UNPIVOT (amount FOR measure IN (domestic_gross, international_gross, production_budget, marketing_spend))
    WHERE amount > 0
), medians AS (
    SELECT year, measure, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS year_median FROM amounts GROUP BY year, measure
)
SELECT unified_title, year, measure, amount, year_median,
       CASE WHEN amount > year_median::HUGEINT * 100 THEN 'high' WHEN amount::HUGEINT * 100 < year_median THEN 'low' END
           AS direction
FROM amounts JOIN medians USING (year, measure)
WHERE direction IS NOT NULL
