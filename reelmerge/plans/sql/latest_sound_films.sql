-- uses: feed_rows=delivered_rows, unified_rows, complete_deliveries, audience_file_audit
SELECT *
FROM unified_rows
WHERE delivery_date = (
    SELECT max(delivery_date)
    FROM complete_deliveries
    WHERE delivery_date NOT IN (SELECT delivery_date FROM audience_file_audit WHERE status <> 'ok')
      AND delivery_date IN (SELECT delivery_date FROM unified_rows)
)
