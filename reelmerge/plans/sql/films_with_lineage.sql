-- uses: merged_rows
SELECT unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score,
       total_audience_ratings, domestic_gross, international_gross, production_budget, marketing_spend,
       in_critics IS NOT NULL AS in_critics,
       in_audience IS NOT NULL AS in_audience,
       in_box_domestic IS NOT NULL AS in_box_domestic,
       in_box_international IS NOT NULL AS in_box_international,
       in_financials IS NOT NULL AS in_financials,
       CASE WHEN domestic_gross_p3 IS NOT NULL THEN 'box_domestic'
            WHEN domestic_gross_p2 IS NOT NULL THEN 'audience' END AS gross_source,
       CASE WHEN domestic_gross_p3 <> domestic_gross_p2 THEN domestic_gross_p2 END AS overruled_gross
FROM merged_rows
WHERE year >= 1888 AND coalesce(production_budget, 0) >= 0
