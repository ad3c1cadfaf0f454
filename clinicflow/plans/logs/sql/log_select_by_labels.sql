SELECT pod_uid, container, line_no, logged_at, pod_namespace, pod, log_stream, message
FROM @log_ingest_stream
WHERE app = 'billing-service'
