-- The film rows with worldwide takings and decade.
-- uses: film_rows
SELECT *, coalesce(domestic_gross::HUGEINT + international_gross, domestic_gross, international_gross) AS worldwide,
       year // 10 * 10 AS decade
FROM film_rows
