-- uses: key_feeds
SELECT *, films / sum(films) OVER (PARTITION BY year) AS year_share
FROM (
    SELECT year, 'critics' IN feeds AS in_critics, 'audience' IN feeds AS in_audience,
           'box_domestic' IN feeds AS in_box_domestic, 'box_international' IN feeds AS in_box_international,
           'financials' IN feeds AS in_financials, count(*) AS films
    FROM key_feeds
    GROUP BY ALL
)
