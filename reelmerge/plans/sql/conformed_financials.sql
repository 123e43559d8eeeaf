-- uses: keyed_rows
SELECT unified_title, year, production_budget, marketing_spend FROM keyed_rows WHERE feed = 'financials'
