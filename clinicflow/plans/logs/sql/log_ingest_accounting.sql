WITH fates AS (
    SELECT pod_uid, container,
           CASE WHEN line_no <> entry_line THEN 'piece' WHEN entry_line IS NULL THEN 'unfinished'
                WHEN container = 'POD' THEN 'sandbox'
                WHEN NOT EXISTS (FROM pods p WHERE p.pod_uid = l.pod_uid
                                     AND p.container = l.container)
                THEN 'unknown'
                WHEN logged_at < ingested_at - INTERVAL 168 HOUR THEN 'too_old' ELSE 'stored' END
                    AS fate
    FROM @log_pieces l
)
SELECT pod_uid, container, raw_rows, raw_rows - count(*) AS repeated_rows,
       count(*) FILTER (fate = 'unfinished') AS unfinished_lines,
       count(*) FILTER (fate = 'sandbox') AS sandbox_entries,
       count(*) FILTER (fate = 'unknown') AS unknown_entries,
       count(*) FILTER (fate = 'too_old') AS too_old_entries,
       count(*) FILTER (fate = 'stored') AS stored_entries
FROM fates JOIN (SELECT pod_uid, container, count(*) AS raw_rows FROM log_lines GROUP BY ALL)
USING (pod_uid, container)
GROUP BY pod_uid, container, raw_rows
