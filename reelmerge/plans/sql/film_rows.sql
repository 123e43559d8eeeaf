-- One row per film.
-- uses: film_snapshots
SELECT * EXCLUDE (delivery_date) FROM film_snapshots
