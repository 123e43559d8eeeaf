-- uses: feed_rows=delivered_rows, keyed_rows
SELECT delivery_date, unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews
FROM keyed_rows WHERE feed = 'critics'
