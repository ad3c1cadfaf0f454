SELECT log_date, pod_uid, container, coalesce(log_stream, '') AS log_stream, pod_namespace, pod,
       node, app, count(*) AS entries, sum(strlen(message))::BIGINT AS message_bytes,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM @log_ingest_stream
GROUP BY ALL
