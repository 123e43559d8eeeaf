-- uses: key_feeds
SELECT e.unified_title, e.year AS earlier_year, len(e.feeds)::INTEGER AS earlier_feeds, len(l.feeds)::INTEGER AS later_feeds,
       CASE WHEN len(l.feeds) > len(e.feeds) THEN l.year ELSE e.year END AS suggested_year
FROM key_feeds e JOIN key_feeds l ON l.unified_title = e.unified_title AND l.year - 1 = e.year
WHERE e.unified_title <> '' AND NOT list_has_any(e.feeds, l.feeds)
