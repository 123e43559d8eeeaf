-- uses: box_messages
SELECT update_id, unified_title, year, market, sent_at, gross, lag(update_id) OVER series AS previous_update_id,
       lag(gross) OVER series AS previous_gross
FROM box_messages
WHERE gross IS NOT NULL
WINDOW series AS (PARTITION BY unified_title, year, market ORDER BY sent_at, update_id)
QUALIFY previous_gross > 0 AND gross::HUGEINT * 10 < previous_gross::HUGEINT * 9
