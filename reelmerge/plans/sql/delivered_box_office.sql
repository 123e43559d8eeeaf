-- uses: feed_rows=delivered_rows, box_office_rows
SELECT delivery_date, unified_title, year, domestic_gross_p3, international_gross, production_budget, marketing_spend
FROM box_office_rows
