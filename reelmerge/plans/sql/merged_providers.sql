-- uses: merged_rows
SELECT unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score,
       total_audience_ratings, domestic_gross_p2, domestic_gross_p3, international_gross, production_budget, marketing_spend
FROM merged_rows
