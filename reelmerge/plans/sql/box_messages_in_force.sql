-- The latest usable update of each film and market.
-- uses: box_messages
SELECT * FROM box_messages
QUALIFY row_number() OVER (PARTITION BY unified_title, year, market ORDER BY sent_at DESC, update_id DESC) = 1
