-- uses: keyed_rows
SELECT feed, unified_title, year, count(*) AS row_count, count(DISTINCT raw_title) AS spellings,
       count(DISTINCT (critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score, total_audience_ratings,
                       domestic_gross_p2, domestic_gross_p3, international_gross, production_budget, marketing_spend)) AS versions
FROM keyed_rows
WHERE unified_title IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
