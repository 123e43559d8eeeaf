-- uses: valid_rows
SELECT * EXCLUDE (gap), gap::DECIMAL(38, 0) AS difference, gap / nullif(abs(box_gross::HUGEINT), 0) AS relative_gap
FROM (
    SELECT unified_title, year, max(domestic_gross_p3) AS box_gross, max(domestic_gross_p2) AS audience_gross,
           audience_gross::HUGEINT - box_gross AS gap
    FROM valid_rows
    GROUP BY unified_title, year
)
WHERE 100 * abs(gap) > abs(box_gross::HUGEINT)
