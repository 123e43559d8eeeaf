WITH cells AS (
    SELECT 'critics' AS feed, * FROM critics UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'audience', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (audience_avg + 0.0::DOUBLE AS audience_avg) FROM audience))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'box_domestic', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM box_domestic) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'box_international', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM box_international) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'financials', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM financials) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT feed, column_name, value, count(*) AS copies FROM cells GROUP BY ALL
), declared AS (
    SELECT table_name AS feed, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('critics', 'audience', 'box_domestic', 'box_international', 'financials')
)
SELECT feed, column_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM declared LEFT JOIN counted USING (feed, column_name)
GROUP BY feed, column_name
