-- The usable box-office updates, each once; gross is null for a withdrawal.
SELECT DISTINCT update_id, sent_at, title_key(title) AS unified_title, first_int(u.year) AS year, market,
       CASE change_kind WHEN 'set' THEN box_office_gross_usd END AS gross
FROM box_updates u
WHERE title IS NOT NULL AND first_int(u.year) >= 1888 AND sent_at IS NOT NULL
  AND market IN ('domestic', 'international')
  AND (change_kind = 'withdraw' OR (change_kind = 'set' AND box_office_gross_usd IS NOT NULL))
