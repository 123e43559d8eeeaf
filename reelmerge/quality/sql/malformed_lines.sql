-- uses: csv_records
WITH expected (feed, width) AS (VALUES ('critics', 5), ('box_domestic', 3), ('box_international', 3), ('financials', 4))
SELECT file_id, line_no, delivery_date, feed, line_text, len(fields)::INTEGER AS field_count,
       CASE WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields'
            WHEN feed <> 'critics'
             AND len(list_filter(fields[3:], lambda field: field IS NOT NULL AND strict_amount(field) IS NULL)) > 0
            THEN 'bad_number' END AS reason
FROM csv_records JOIN expected USING (feed)
WHERE reason IS NOT NULL
