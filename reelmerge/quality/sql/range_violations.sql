-- uses: unified_films
SELECT year, rule, violations, year_rows
FROM (
    SELECT year, count(*) AS year_rows,
           count(*) FILTER (unified_title IS NULL OR unified_title IN ('', ' ')) AS title_missing,
           count(*) FILTER (critic_score_pct NOT BETWEEN 0 AND 100) AS critic_pct_range,
           count(*) FILTER (isnan(top_critic_score) OR top_critic_score NOT BETWEEN 0 AND 10) AS top_score_range,
           count(*) FILTER (isnan(audience_avg_score) OR audience_avg_score NOT BETWEEN 0 AND 10) AS audience_score_range,
           count(*) FILTER (total_critic_reviews < 0 OR total_audience_ratings < 0) AS negative_count,
           count(*) FILTER (domestic_gross < 0 OR international_gross < 0 OR marketing_spend < 0) AS negative_money
    FROM unified_films
    GROUP BY year
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (year, year_rows))))
WHERE violations > 0
