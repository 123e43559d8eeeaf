-- uses: box_messages_in_force, audience_messages
SELECT *
FROM (
    SELECT unified_title, year, gross AS domestic_gross, 'box_updates' AS gross_source, update_id, sent_at
    FROM box_messages_in_force
    WHERE market = 'domestic'
    UNION ALL
    SELECT unified_title, year, domestic_gross_p2, 'audience_updates', update_id, sent_at FROM audience_messages
)
WHERE domestic_gross IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY unified_title, year ORDER BY gross_source = 'box_updates' DESC, sent_at DESC, update_id DESC
) = 1
