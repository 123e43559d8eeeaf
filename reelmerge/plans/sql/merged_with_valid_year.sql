-- uses: merged_providers
SELECT * FROM merged_providers WHERE year >= 1888
