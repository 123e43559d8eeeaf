-- A walk stops before a key that it has already visited.
-- uses: title_links
WITH RECURSIVE successors AS (
    SELECT old, first(new ORDER BY changed_on DESC NULLS LAST, new) AS new FROM title_links WHERE old <> new GROUP BY old
), walks (origin, place, visited) AS (
    SELECT old, new, [old] FROM successors
    UNION ALL
    SELECT origin, new, list_append(visited, place) FROM walks JOIN successors ON old = place WHERE place NOT IN visited
)
SELECT old.title AS unified_title, old.year AS year, place.title AS current_title, place.year AS current_year,
       len(visited)::INTEGER AS hops, place IS NULL AS cyclic
FROM successors LEFT JOIN (FROM walks ANTI JOIN successors ON old = place) ON origin = old
