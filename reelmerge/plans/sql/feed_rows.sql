-- The five raw feeds in one table, as a single delivery.
SELECT DATE '1970-01-01' AS delivery_date, NULL::BIGINT AS file_id, *
FROM (
    SELECT 'critics' AS feed, movie_title AS raw_title, release_year AS raw_year, critic_score_percentage AS pct_text,
           top_critic_score AS top_text, total_critic_reviews_counted AS count_text
    FROM critics
    UNION ALL BY NAME
    SELECT 'audience' AS feed, title AS raw_title, year AS raw_year, audience_avg AS audience_avg_score,
           audience_count AS total_audience_ratings, domestic_gross AS domestic_gross_p2
    FROM audience
    UNION ALL BY NAME
    SELECT 'box_domestic' AS feed, title AS raw_title, year AS raw_year, box_office_gross_usd AS domestic_gross_p3
    FROM box_domestic
    UNION ALL BY NAME
    SELECT 'box_international' AS feed, title AS raw_title, year AS raw_year, box_office_gross_usd AS international_gross
    FROM box_international
    UNION ALL BY NAME
    SELECT 'financials' AS feed, title AS raw_title, year AS raw_year, budget AS production_budget,
           marketing AS marketing_spend
    FROM financials
)
