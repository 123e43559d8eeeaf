-- Each audience file with the objects of its first JSON value, which ends where its brackets first balance.
WITH listed AS (
    SELECT file_id, regexp_extract_all(body, '(?s)"(?:[^"\\]|\\.)*"|[^"\[\]{}]+|.') AS tokens FROM audience_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM listed
), depths AS (
    SELECT *,
           sum(CASE WHEN token IN ('[', '{') THEN 1 WHEN token IN (']', '}') THEN -1 ELSE 0 END)
               OVER (PARTITION BY file_id ORDER BY place) AS depth,
           sum(length(token)) OVER (PARTITION BY file_id ORDER BY place) AS characters
    FROM tokens
), ends AS (
    SELECT file_id, min(characters)::BIGINT AS last FROM depths WHERE depth = 0 AND token IN (']', '}') GROUP BY file_id
), parsed AS (
    -- DuckDB takes a bare NaN or infinity, which is not JSON.
    SELECT file_id, delivery_date, body, body[last + 1:] AS remainder,
           CASE WHEN NOT regexp_matches(regexp_replace(body[:last], '(?s)"(?:[^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')
                THEN try_cast(body[:last] AS JSON) END AS value
    FROM audience_files LEFT JOIN ends USING (file_id)
), elements AS (
    SELECT *, CASE json_type(value) WHEN 'OBJECT' THEN [value] WHEN 'ARRAY' THEN json_extract(value, '$[*]') END AS items
    FROM parsed
)
SELECT file_id, delivery_date,
       NOT regexp_matches(body, '[^ \t\r\n]') AS is_blank,
       regexp_matches(remainder, '[^ \t\r\n]') AS has_remainder,
       CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0 THEN items END AS objects
FROM elements
