WITH errors AS (
    SELECT *, coalesce(logged_at > lag(logged_at)
                           OVER (PARTITION BY pod_uid, container ORDER BY logged_at)
                                   + INTERVAL 60 SECOND, true) AS opens
    FROM @log_ingest_stream
    WHERE log_stream = 'stderr'
)
SELECT pod_uid, container, min(logged_at) AS started_at, max(logged_at) AS ended_at, app,
       count(*) AS error_entries, first(message ORDER BY logged_at, line_no) AS first_message
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY pod_uid, container ORDER BY logged_at) AS run
      FROM errors)
GROUP BY pod_uid, container, app, run
HAVING count(*) >= 5
