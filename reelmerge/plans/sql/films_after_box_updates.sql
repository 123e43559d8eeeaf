-- uses: film_rows, box_messages_in_force
WITH films AS (
    FROM film_rows
    UNION ALL BY NAME
    SELECT DISTINCT unified_title, year FROM box_messages_in_force ANTI JOIN film_rows USING (unified_title, year)
    WHERE gross IS NOT NULL
)
SELECT f.* REPLACE (
           CASE WHEN d.update_id IS NULL THEN f.domestic_gross ELSE d.gross END AS domestic_gross,
           CASE WHEN i.update_id IS NULL THEN f.international_gross ELSE i.gross END AS international_gross
       )
FROM films f
LEFT JOIN box_messages_in_force d ON d.unified_title = f.unified_title AND d.year = f.year AND d.market = 'domestic'
LEFT JOIN box_messages_in_force i ON i.unified_title = f.unified_title AND i.year = f.year AND i.market = 'international'
