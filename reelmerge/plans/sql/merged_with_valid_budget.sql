-- uses: merged_providers
SELECT * FROM merged_providers WHERE production_budget IS NULL OR production_budget >= 0
