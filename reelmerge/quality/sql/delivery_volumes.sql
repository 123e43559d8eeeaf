-- Each feed's records per delivery, against the last delivery in which it had any.
-- uses: feed_rows=delivered_rows, keyed_rows
WITH counts AS (
    SELECT feeds.feed, dates.delivery_date, count(k.feed) AS records,
           count(*) FILTER (k.unified_title IS NOT NULL AND k.year >= 1888) AS keyed_records,
           count(k.feed) FILTER (
               coalesce(critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score,
                        total_audience_ratings, domestic_gross_p2, domestic_gross_p3, international_gross,
                        production_budget, marketing_spend) IS NULL
           ) AS empty_records
    FROM (SELECT DISTINCT delivery_date FROM keyed_rows) AS dates,
         unnest(['critics', 'audience', 'box_domestic', 'box_international', 'financials']) AS feeds(feed)
    LEFT JOIN keyed_rows AS k ON k.feed = feeds.feed AND k.delivery_date = dates.delivery_date
    GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT arg_max(earlier.records, earlier.delivery_date) FROM counts AS earlier
            WHERE earlier.feed = counts.feed AND earlier.delivery_date < counts.delivery_date AND earlier.records > 0
           ) AS previous_records
    FROM counts
)
SELECT *, (records - previous_records) / previous_records AS change,
       records = 0 OR coalesce(abs(records - previous_records) * 100 > previous_records * 10, false) AS is_suspect
FROM compared
