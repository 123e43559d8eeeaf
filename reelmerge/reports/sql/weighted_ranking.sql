-- uses: film_rows
SELECT (row_number() OVER (ORDER BY weighted_score DESC, unified_title, year))::INTEGER AS position, *
FROM (
    SELECT unified_title, year, audience_avg_score, total_audience_ratings,
           (total_audience_ratings * audience_avg_score + 1000 * avg(audience_avg_score) OVER ())
               / (total_audience_ratings::DOUBLE + 1000) AS weighted_score
    FROM film_rows
    WHERE audience_avg_score BETWEEN 0 AND 10 AND total_audience_ratings > 0
)
QUALIFY position <= 250
