-- uses: keyed_rows
SELECT unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews FROM keyed_rows WHERE feed = 'critics'
