-- The box-office provider's three feeds, fully outer-joined within each delivery.
-- uses: keyed_rows
SELECT *
FROM (
    SELECT *
    FROM (
        SELECT delivery_date, unified_title, year, domestic_gross_p3, true AS in_box_domestic
        FROM keyed_rows WHERE feed = 'box_domestic'
    ) FULL JOIN (
        SELECT delivery_date, unified_title, year, international_gross, true AS in_box_international
        FROM keyed_rows WHERE feed = 'box_international'
    ) USING (delivery_date, unified_title, year)
) FULL JOIN (
    SELECT delivery_date, unified_title, year, production_budget, marketing_spend, true AS in_financials
    FROM keyed_rows WHERE feed = 'financials'
) USING (delivery_date, unified_title, year)
