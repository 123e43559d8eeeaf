-- Every feed row with its match key, and the critics' text as numbers.
-- uses: feed_rows
SELECT *, title_key(raw_title) AS unified_title, first_int(raw_year) AS year,
       lenient_int(pct_text) AS critic_score_pct,
       lenient_double(top_text) AS top_critic_score,
       lenient_int(count_text) AS total_critic_reviews
FROM feed_rows
