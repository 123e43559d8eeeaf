-- uses: film_takings
WITH ranked AS (
    SELECT year, worldwide, row_number() OVER falling AS place, sum(worldwide) OVER falling AS running,
           count(*) OVER (PARTITION BY year) AS n, sum(worldwide) OVER (PARTITION BY year) AS total
    FROM film_takings
    WHERE worldwide > 0
    WINDOW falling AS (PARTITION BY year ORDER BY worldwide DESC, unified_title ROWS UNBOUNDED PRECEDING)
), differences AS (
    SELECT year, sum(abs(a.worldwide - b.worldwide)) / 2 AS over_pairs FROM ranked a JOIN ranked b USING (year) GROUP BY year
)
SELECT year, n AS films, total::DECIMAL(38, 0) AS worldwide_total, round(over_pairs / (n * total), 9) AS gini,
       sum(worldwide) FILTER (place <= ceil(n / 10)) / total AS top_tenth_share,
       min(place) FILTER (2 * running >= total) AS films_for_half
FROM ranked JOIN differences USING (year)
GROUP BY year, n, total, over_pairs
