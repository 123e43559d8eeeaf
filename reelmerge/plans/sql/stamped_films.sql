-- uses: unified_films
SELECT *, TIMESTAMPTZ '${at}' AS ingestion_timestamp FROM unified_films
