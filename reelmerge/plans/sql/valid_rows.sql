-- The feed rows with a title and a valid year.
-- uses: keyed_rows
SELECT * FROM keyed_rows WHERE unified_title IS NOT NULL AND year >= 1888
