-- uses: film_takings
WITH pairs AS (
    SELECT decade, worldwide, factor, score, NULL::BIGINT AS amount
    FROM film_takings UNPIVOT (score FOR factor IN (critic_score_pct, top_critic_score, audience_avg_score))
    UNION ALL
    SELECT decade, worldwide, factor, NULL, amount
    FROM film_takings UNPIVOT (amount FOR factor IN (production_budget, marketing_spend))
), ranked AS (
    SELECT decade, factor,
           rank() OVER (PARTITION BY decade, factor ORDER BY score, amount)
               + (count(*) OVER (PARTITION BY decade, factor, score, amount) - 1) / 2 AS x,
           rank() OVER (PARTITION BY decade, factor ORDER BY worldwide)
               + (count(*) OVER (PARTITION BY decade, factor, worldwide) - 1) / 2 AS y
    FROM pairs
    WHERE worldwide IS NOT NULL
)
SELECT decade, factor AS driver, count(*) AS films,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rank_correlation
FROM ranked
GROUP BY decade, factor
