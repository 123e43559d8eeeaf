-- Each valid key with the feeds that list it.
-- uses: valid_rows
SELECT unified_title, year, list(DISTINCT feed) AS feeds FROM valid_rows GROUP BY ALL
