SELECT coalesce(app, '') AS app, date_trunc('hour', logged_at) AS hour_start, count(*) AS entries,
       count(*) FILTER (log_stream = 'stderr') AS error_entries,
       error_entries / entries AS error_share
FROM @log_ingest_stream
GROUP BY 1, 2
