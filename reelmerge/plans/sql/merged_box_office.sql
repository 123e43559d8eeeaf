-- uses: box_office_rows
SELECT unified_title, year, domestic_gross_p3, international_gross, production_budget, marketing_spend FROM box_office_rows
