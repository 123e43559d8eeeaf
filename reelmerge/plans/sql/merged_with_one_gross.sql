-- uses: merged_providers
SELECT * EXCLUDE (domestic_gross_p2, domestic_gross_p3), coalesce(domestic_gross_p3, domestic_gross_p2) AS domestic_gross
FROM merged_providers
