-- uses: keyed_rows
SELECT raw_title, unified_title, count(*) AS row_count FROM keyed_rows WHERE raw_title IS NOT NULL GROUP BY ALL
