-- uses: valid_rows
SELECT *, EXISTS (FROM valid_rows v WHERE v.unified_title = k.unified_title AND v.year <> k.year AND v.feed <> k.feed)
              AS title_elsewhere
FROM (
    SELECT unified_title, year, min(feed) AS feed, count(*) AS row_count, min(raw_title) AS raw_title
    FROM valid_rows
    GROUP BY unified_title, year
    HAVING count(DISTINCT feed) = 1
) k
