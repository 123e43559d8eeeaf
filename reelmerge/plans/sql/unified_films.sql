-- uses: unified_rows
SELECT * EXCLUDE (delivery_date) FROM unified_rows
