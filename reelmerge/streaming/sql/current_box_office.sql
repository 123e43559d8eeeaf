-- uses: box_messages_in_force
SELECT unified_title, year, max(gross) FILTER (market = 'domestic') AS domestic_gross,
       max(gross) FILTER (market = 'international') AS international_gross, max(sent_at) AS last_sent_at
FROM box_messages_in_force
GROUP BY ALL
HAVING count(gross) > 0
