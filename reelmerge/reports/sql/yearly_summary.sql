-- uses: film_rows
WITH years AS (
    SELECT year, count(*) AS films,
           sum(domestic_gross)::DECIMAL(38, 0) AS domestic_total,
           sum(international_gross)::DECIMAL(38, 0) AS international_total,
           sum(production_budget)::DECIMAL(38, 0) AS budget_total,
           avg(critic_score_pct) FILTER (critic_score_pct BETWEEN 0 AND 100) AS mean_critic_pct,
           sum(audience_avg_score * total_audience_ratings) FILTER (is_rated)
               / sum(total_audience_ratings) FILTER (is_rated) AS mean_audience_score
    FROM (SELECT *, audience_avg_score BETWEEN 0 AND 10 AND total_audience_ratings > 0 AS is_rated FROM film_rows)
    GROUP BY year
)
SELECT y.*, CASE WHEN p.domestic_total > 0 THEN (y.domestic_total - p.domestic_total)::DOUBLE / p.domestic_total::DOUBLE END
                AS domestic_growth
FROM years y LEFT JOIN years p ON p.year = y.year - 1
