-- Every update of both providers, usable or not, once, with its number of copies.
SELECT source, update_id, received_at, title, year AS raw_year, epoch_us(received_at) - epoch_us(sent_at) AS delay_micros,
       count(*) AS copies
FROM (SELECT 'audience_updates' AS source, * FROM audience_updates UNION ALL BY NAME SELECT 'box_updates' AS source, * FROM box_updates)
GROUP BY ALL
