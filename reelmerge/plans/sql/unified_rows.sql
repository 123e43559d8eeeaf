-- The resolved rows that pass the quality rules.
-- uses: resolved_rows
SELECT * FROM resolved_rows WHERE year >= 1888 AND coalesce(production_budget, 0) >= 0
