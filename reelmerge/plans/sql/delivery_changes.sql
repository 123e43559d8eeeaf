-- uses: feed_rows=delivered_rows, film_snapshots, complete_deliveries
WITH newer AS (
    SELECT previous_date, f.* FROM film_snapshots f JOIN complete_deliveries USING (delivery_date)
), older AS (
    SELECT delivery_date AS previous_date, f.* REPLACE (next_date AS delivery_date)
    FROM film_snapshots f JOIN complete_deliveries USING (delivery_date)
), compared AS (
    SELECT delivery_date, previous_date, unified_title, year,
           CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           concat_ws(
               ',',
               CASE WHEN n.critic_score_pct IS DISTINCT FROM o.critic_score_pct THEN 'critic_score_pct' END,
               CASE WHEN n.top_critic_score IS DISTINCT FROM o.top_critic_score THEN 'top_critic_score' END,
               CASE WHEN n.total_critic_reviews IS DISTINCT FROM o.total_critic_reviews THEN 'total_critic_reviews' END,
               CASE WHEN n.audience_avg_score IS DISTINCT FROM o.audience_avg_score THEN 'audience_avg_score' END,
               CASE WHEN n.total_audience_ratings IS DISTINCT FROM o.total_audience_ratings THEN 'total_audience_ratings' END,
               CASE WHEN n.domestic_gross IS DISTINCT FROM o.domestic_gross THEN 'domestic_gross' END,
               CASE WHEN n.international_gross IS DISTINCT FROM o.international_gross THEN 'international_gross' END,
               CASE WHEN n.production_budget IS DISTINCT FROM o.production_budget THEN 'production_budget' END,
               CASE WHEN n.marketing_spend IS DISTINCT FROM o.marketing_spend THEN 'marketing_spend' END
           ) AS differing
    FROM newer n FULL JOIN older o USING (delivery_date, previous_date, unified_title, year)
)
SELECT * EXCLUDE (differing), CASE change_type WHEN 'changed' THEN differing END AS changed_columns
FROM compared
WHERE delivery_date IS NOT NULL AND previous_date IS NOT NULL AND (change_type <> 'changed' OR differing <> '')
