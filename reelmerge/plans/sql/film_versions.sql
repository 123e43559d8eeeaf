-- Deliveries in which a film has the same values form a run while their numbers keep step.
-- uses: feed_rows=delivered_rows, film_snapshots, complete_deliveries
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY delivery_date) AS number FROM complete_deliveries
), runs AS (
    SELECT f.*, next_date,
           number - row_number() OVER (
               PARTITION BY unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews, audience_avg_score,
                            total_audience_ratings, domestic_gross, international_gross, production_budget, marketing_spend
               ORDER BY number
           ) AS run
    FROM film_snapshots f JOIN numbered USING (delivery_date)
)
SELECT * EXCLUDE (run)
FROM (
    SELECT unified_title, year, min(delivery_date) AS valid_from, arg_max_null(next_date, delivery_date) AS valid_to,
           * EXCLUDE (unified_title, year, delivery_date, next_date)
    FROM runs
    GROUP BY ALL
)
