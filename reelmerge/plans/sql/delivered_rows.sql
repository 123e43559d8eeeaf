-- The records of all raw deliveries in one table, with the same columns as feed_rows.
-- uses: csv_records, json_files
SELECT delivery_date, feed, fields[1] AS raw_title, fields[2] AS raw_year,
       CASE feed WHEN 'critics' THEN fields[3] END AS pct_text,
       CASE feed WHEN 'critics' THEN fields[4] END AS top_text,
       CASE feed WHEN 'critics' THEN fields[5] END AS count_text,
       CASE feed WHEN 'box_domestic' THEN strict_amount(fields[3]) END AS domestic_gross_p3,
       CASE feed WHEN 'box_international' THEN strict_amount(fields[3]) END AS international_gross,
       CASE feed WHEN 'financials' THEN strict_amount(fields[3]) END AS production_budget,
       CASE feed WHEN 'financials' THEN strict_amount(fields[4]) END AS marketing_spend
FROM csv_records
WHERE feed IN ('critics', 'box_domestic', 'box_international', 'financials')
UNION ALL BY NAME
SELECT delivery_date, file_id, 'audience' AS feed,
       o ->> 'title' AS raw_title, o ->> 'year' AS raw_year,
       CASE WHEN json_type(o, 'audience_avg') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              OR (o ->> 'audience_avg') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
            THEN (o ->> 'audience_avg')::DOUBLE END AS audience_avg_score,
       CASE WHEN json_type(o, 'audience_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(o ->> 'audience_count' AS BIGINT) END AS total_audience_ratings,
       CASE WHEN json_type(o, 'domestic_gross') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(o ->> 'domestic_gross' AS BIGINT) END AS domestic_gross_p2
FROM (SELECT file_id, delivery_date, unnest(coalesce(objects, ['{}'::JSON])) AS o FROM json_files WHERE NOT is_blank)
