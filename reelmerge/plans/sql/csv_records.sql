-- The CSV lines that hold a record, each with the list of its fields.
SELECT *,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
           lambda field: nullif(
               CASE WHEN regexp_full_match(field, '"(?:[^"\\]|\\.)*"') THEN replace(field[2:-2], '\"', '"') ELSE field END,
               ''
           )
       ) AS fields
FROM csv_lines
WHERE line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]')
