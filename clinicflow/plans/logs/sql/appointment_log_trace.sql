SELECT appointment_ref, count(*) AS entries,
       count(*) FILTER (log_stream = 'stderr') AS error_entries,
       count(DISTINCT app) AS apps, min(logged_at) AS first_at, max(logged_at) AS last_at,
       (SELECT count(*) FROM invoices WHERE appointment_id = appointment_ref) AS invoice_count
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(message, 'appointment=(\d+)', 1)))
                 AS appointment_ref
      FROM @log_ingest_stream)
GROUP BY appointment_ref
