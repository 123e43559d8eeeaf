-- uses: film_rows, audience_messages, keyed_rows
WITH newest AS (
    SELECT unified_title, year,
           last(audience_avg_score ORDER BY sent_at, update_id) FILTER (isfinite(audience_avg_score)) AS score,
           last(total_audience_ratings ORDER BY sent_at, update_id) FILTER (total_audience_ratings IS NOT NULL) AS ratings,
           last(domestic_gross_p2 ORDER BY sent_at, update_id) FILTER (domestic_gross_p2 IS NOT NULL) AS gross
    FROM audience_messages
    GROUP BY ALL
), allowed AS (
    SELECT * REPLACE (
        CASE WHEN NOT EXISTS (
            FROM keyed_rows k WHERE k.unified_title = n.unified_title AND k.year = n.year AND k.domestic_gross_p3 IS NOT NULL
        ) THEN gross END AS gross
    )
    FROM newest n
)
SELECT * EXCLUDE (score, ratings, gross) REPLACE (
           coalesce(score, audience_avg_score) AS audience_avg_score,
           coalesce(ratings, total_audience_ratings) AS total_audience_ratings,
           coalesce(gross, domestic_gross) AS domestic_gross
       )
FROM (FROM film_rows FULL JOIN allowed USING (unified_title, year))
