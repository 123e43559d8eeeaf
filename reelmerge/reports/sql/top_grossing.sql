-- uses: film_takings
SELECT year, (row_number() OVER (PARTITION BY year ORDER BY f.worldwide DESC, unified_title))::INTEGER AS position,
       unified_title, domestic_gross, international_gross, f.worldwide::DECIMAL(38, 0) AS worldwide,
       f.worldwide / sum(f.worldwide) OVER (PARTITION BY year) AS year_share
FROM film_takings f
WHERE f.worldwide > 0
QUALIFY position <= 10
