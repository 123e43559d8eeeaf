-- All five feeds, fully outer-joined within each delivery, with the domestic gross settled.
-- uses: keyed_rows, box_office_rows
SELECT *, coalesce(domestic_gross_p3, domestic_gross_p2) AS domestic_gross
FROM (
    SELECT *
    FROM (
        SELECT delivery_date, unified_title, year, critic_score_pct, top_critic_score, total_critic_reviews,
               true AS in_critics
        FROM keyed_rows WHERE feed = 'critics'
    ) FULL JOIN (
        SELECT delivery_date, unified_title, year, audience_avg_score, total_audience_ratings, domestic_gross_p2,
               true AS in_audience
        FROM keyed_rows WHERE feed = 'audience'
    ) USING (delivery_date, unified_title, year)
) FULL JOIN box_office_rows USING (delivery_date, unified_title, year)
