-- uses: keyed_rows
SELECT unified_title, year, domestic_gross_p3 FROM keyed_rows WHERE feed = 'box_domestic'
