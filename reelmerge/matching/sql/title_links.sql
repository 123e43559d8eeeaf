-- The title changes whose two keys are complete.
SELECT *
FROM (
    SELECT {'title': title_key(old_title), 'year': first_int(old_year)} AS old,
           {'title': title_key(new_title), 'year': first_int(new_year)} AS new, changed_on
    FROM title_changes
)
WHERE old.title IS NOT NULL AND old.year IS NOT NULL AND new.title IS NOT NULL AND new.year IS NOT NULL
