-- uses: feed_rows=delivered_rows, json_files, valid_rows
SELECT file_id, delivery_date,
       CASE WHEN is_blank THEN 'empty'
            WHEN objects IS NULL THEN 'unreadable'
            WHEN has_remainder THEN 'extra_content'
            ELSE 'ok' END AS status,
       coalesce(len(objects), 0) AS records_read,
       (SELECT count(*) FROM valid_rows v WHERE v.file_id = f.file_id) AS records_keyed
FROM json_files f
