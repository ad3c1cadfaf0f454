SELECT pod_uid, container, line_no, logged_at, logged_at::DATE AS log_date, log_stream, message,
       pod_namespace, pod, node, app, 'kubernetes-pods' AS job
FROM @log_entries_parse JOIN (SELECT DISTINCT * FROM pods) USING (pod_uid, container)
WHERE container <> 'POD' AND logged_at >= ingested_at - INTERVAL 168 HOUR
