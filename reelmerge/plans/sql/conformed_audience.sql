-- uses: keyed_rows
SELECT unified_title, year, audience_avg_score, total_audience_ratings, domestic_gross_p2
FROM keyed_rows WHERE feed = 'audience'
