-- uses: keyed_rows
SELECT unified_title, year, international_gross FROM keyed_rows WHERE feed = 'box_international'
