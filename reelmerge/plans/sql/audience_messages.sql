-- The usable audience updates, each once.
SELECT DISTINCT update_id, sent_at, received_at, title_key(title) AS unified_title, first_int(u.year) AS year,
       audience_avg AS audience_avg_score, audience_count AS total_audience_ratings, domestic_gross AS domestic_gross_p2
FROM audience_updates u
WHERE title IS NOT NULL AND first_int(u.year) >= 1888 AND sent_at IS NOT NULL
