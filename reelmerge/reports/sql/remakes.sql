-- uses: film_takings
SELECT f.unified_title, f.year, p.year AS previous_year, f.worldwide::DECIMAL(38, 0) AS worldwide,
       p.worldwide::DECIMAL(38, 0) AS previous_worldwide, f.critic_score_pct::BIGINT - p.critic_score_pct AS critic_change
FROM film_takings f JOIN film_takings p ON p.unified_title = f.unified_title AND p.year <= f.year - 2
WHERE f.unified_title <> ''
QUALIFY row_number() OVER (PARTITION BY f.unified_title, f.year ORDER BY p.year DESC) = 1
