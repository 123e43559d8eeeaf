-- uses: feed_rows=delivered_rows, keyed_rows
SELECT file_id, delivery_date, unified_title, year, audience_avg_score, total_audience_ratings, domestic_gross_p2
FROM keyed_rows WHERE feed = 'audience'
