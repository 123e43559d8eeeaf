-- The merged rows in the published columns.
-- uses: merged_rows
SELECT delivery_date, unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score,
       total_audience_ratings, domestic_gross, international_gross, production_budget, marketing_spend
FROM merged_rows
