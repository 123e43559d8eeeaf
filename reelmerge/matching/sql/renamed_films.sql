-- uses: film_rows, current_titles
SELECT coalesce(current_title, f.unified_title) AS unified_title, coalesce(current_year, f.year) AS year,
       max(COLUMNS(f.* EXCLUDE (unified_title, year))), count(*) AS merged_keys
FROM film_rows f
LEFT JOIN current_titles c ON c.unified_title = f.unified_title AND c.year = f.year AND current_year >= 1888
GROUP BY 1, 2
