-- uses: keyed_rows
SELECT raw_title AS movie_title, raw_year AS release_year, pct_text AS critic_score_percentage,
       top_text AS top_critic_score_raw, count_text AS total_critic_reviews_counted,
       critic_score_pct, top_critic_score, total_critic_reviews,
       (pct_text IS NOT NULL AND critic_score_pct IS NULL)::INTEGER
           + (top_text IS NOT NULL AND top_critic_score IS NULL)::INTEGER
           + (count_text IS NOT NULL AND total_critic_reviews IS NULL)::INTEGER AS failed_casts
FROM keyed_rows WHERE feed = 'critics'
