-- uses: film_rows
SELECT *, avg(gap) OVER (PARTITION BY year) AS year_mean_gap,
       rank() OVER (PARTITION BY year ORDER BY abs(gap) DESC) AS divisive_rank
FROM (
    SELECT unified_title, year, critic_score_pct, round(audience_avg_score * 10)::INTEGER AS audience_pct,
           audience_pct - critic_score_pct AS gap
    FROM film_rows
    WHERE critic_score_pct BETWEEN 0 AND 100 AND audience_avg_score BETWEEN 0 AND 10
)
