WITH headers AS (
    SELECT feed, delivery_date, line_text AS header, count(*) AS file_count FROM csv_lines WHERE line_no = 1 GROUP BY ALL
), dated AS (
    SELECT *, (SELECT max(e.delivery_date) FROM headers e WHERE e.feed = h.feed AND e.delivery_date < h.delivery_date) AS previous
    FROM headers h
)
SELECT feed, delivery_date, header, file_count,
       header IS NOT DISTINCT FROM CASE feed
           WHEN 'critics' THEN 'movie_title,release_year,critic_score_percentage,top_critic_score,total_critic_reviews_counted'
           WHEN 'box_domestic' THEN 'title,year,box_office_gross_usd'
           WHEN 'box_international' THEN 'title,year,box_office_gross_usd'
           WHEN 'financials' THEN 'title,year,budget,marketing'
       END AS matches_schema,
       previous IS NOT NULL
           AND NOT EXISTS (FROM headers e WHERE e.feed = d.feed AND e.delivery_date = d.previous AND e.header = d.header) AS is_new
FROM dated d
