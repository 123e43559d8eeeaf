-- uses: title_links
WITH RECURSIVE edges AS (
    SELECT old AS here, new AS there FROM title_links UNION SELECT new, old FROM title_links
), reached (node, other) AS (
    SELECT here, here FROM edges UNION SELECT node, there FROM reached JOIN edges ON here = other
)
SELECT node.title AS unified_title, node.year AS year, min(other).title AS cluster_title, min(other).year AS cluster_year,
       count(*) AS cluster_size
FROM reached
GROUP BY node
