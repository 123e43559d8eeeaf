-- uses: audience_messages, box_messages
SELECT a.update_id, a.unified_title, a.year, a.sent_at, a.domestic_gross_p2 AS audience_gross, b.update_id AS box_update_id,
       b.gross AS box_gross, coalesce(b.gross, a.domestic_gross_p2) AS resolved_gross
FROM audience_messages a
LEFT JOIN box_messages b ON b.unified_title = a.unified_title AND b.year = a.year AND b.market = 'domestic'
                        AND b.sent_at <= a.sent_at
WHERE a.domestic_gross_p2 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.update_id ORDER BY b.sent_at DESC, b.update_id DESC) = 1
