-- uses: feed_rows=delivered_rows, film_snapshots, complete_deliveries
SELECT row_number() OVER (ORDER BY min(delivery_date), year, unified_title) AS film_id,
       unified_title, year, min(delivery_date) AS first_seen
FROM film_snapshots JOIN complete_deliveries USING (delivery_date)
GROUP BY unified_title, year
