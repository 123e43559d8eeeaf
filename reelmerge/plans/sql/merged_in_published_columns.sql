-- uses: resolved_rows
SELECT * EXCLUDE (delivery_date) FROM resolved_rows
