-- The two deliveries' shares of values are compared at every value that either has.
-- uses: feed_rows=delivered_rows, keyed_rows
WITH measures(feed, measure) AS (
    VALUES ('critics', 'critic_score_pct'), ('critics', 'top_critic_score'), ('critics', 'total_critic_reviews'),
           ('audience', 'audience_avg_score'), ('audience', 'total_audience_ratings'), ('audience', 'domestic_gross_p2'),
           ('box_domestic', 'domestic_gross_p3'), ('box_international', 'international_gross'),
           ('financials', 'production_budget'), ('financials', 'marketing_spend')
), arrivals AS (
    SELECT feed, delivery_date FROM csv_lines WHERE feed <> 'audience'
    UNION
    SELECT 'audience', delivery_date FROM audience_files
), comparisons AS (
    SELECT delivery_date, lag(delivery_date) OVER (PARTITION BY measure ORDER BY delivery_date) AS previous_date, measure
    FROM arrivals JOIN measures USING (feed)
    QUALIFY previous_date IS NOT NULL
), numbers AS (
    SELECT delivery_date AS date, measure, whole, 0::DOUBLE AS score
    FROM (UNPIVOT keyed_rows
          ON critic_score_pct, total_critic_reviews, total_audience_ratings, domestic_gross_p2, domestic_gross_p3,
             international_gross, production_budget, marketing_spend
          INTO NAME measure VALUE whole)
    UNION ALL
    SELECT delivery_date, measure, 0, score
    FROM (UNPIVOT keyed_rows ON top_critic_score, audience_avg_score INTO NAME measure VALUE score)
    WHERE isfinite(score)
), running AS (
    SELECT delivery_date, previous_date, measure,
           count(*) FILTER (date = delivery_date) OVER all_values AS value_count,
           count(*) FILTER (date = previous_date) OVER all_values AS previous_count,
           count(*) FILTER (date = delivery_date) OVER up_to AS now,
           count(*) FILTER (date = previous_date) OVER up_to AS before
    FROM (
        SELECT c.*, date, whole, score
        FROM comparisons c LEFT JOIN numbers n ON n.measure = c.measure AND date IN (delivery_date, previous_date)
    )
    WINDOW all_values AS (PARTITION BY delivery_date, measure),
           up_to AS (PARTITION BY delivery_date, measure ORDER BY whole, score)
)
SELECT delivery_date, previous_date, measure, value_count, previous_count,
       max(abs(now / nullif(value_count, 0) - before / nullif(previous_count, 0))) AS distance
FROM running
GROUP BY ALL
