-- uses: audience_messages, box_messages
SELECT update_id, unified_title, year, sent_at, domestic_gross_p2 AS audience_gross
FROM audience_messages a
WHERE domestic_gross_p2 IS NOT NULL
  AND NOT EXISTS (
      FROM box_messages b
      WHERE b.unified_title = a.unified_title AND b.year = a.year AND b.market = 'domestic' AND b.gross IS NOT NULL
        AND abs(epoch_us(b.sent_at) - epoch_us(a.sent_at)) <= 24 * 3600e6
  )
