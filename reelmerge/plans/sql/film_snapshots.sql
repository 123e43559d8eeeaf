-- One row per delivery and film, each measure at its greatest.
-- uses: unified_rows
SELECT delivery_date, unified_title, year,
       max(critic_score_pct) AS critic_score_pct,
       max(top_critic_score) FILTER (isfinite(top_critic_score)) AS top_critic_score,
       max(total_critic_reviews) AS total_critic_reviews,
       max(audience_avg_score) FILTER (isfinite(audience_avg_score)) AS audience_avg_score,
       max(total_audience_ratings) AS total_audience_ratings,
       max(domestic_gross) AS domestic_gross,
       max(international_gross) AS international_gross,
       max(production_budget) AS production_budget,
       max(marketing_spend) AS marketing_spend
FROM unified_rows
WHERE unified_title IS NOT NULL
GROUP BY ALL
