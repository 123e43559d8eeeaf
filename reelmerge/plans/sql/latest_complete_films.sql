-- uses: feed_rows=delivered_rows, unified_rows, complete_deliveries
SELECT * EXCLUDE (delivery_date) FROM unified_rows WHERE delivery_date = (SELECT max(delivery_date) FROM complete_deliveries)
