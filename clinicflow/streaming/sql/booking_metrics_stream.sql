WITH RECURSIVE counted AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY msg_offset) AS n, t FROM @valid_messages
), starts(opener, s) AS (
    SELECT n, t FROM counted WHERE n = 1
    UNION ALL
    SELECT min(n), arg_min(t, n) FROM starts
           JOIN counted ON n > opener AND t > s + 3600000 GROUP BY opener
)
SELECT 'AppointmentAnalytics' AS metric_type, n AS total_events,
       (n - opener + 1) / greatest((t - s) / 3600000, 0.001::DOUBLE) AS avg_per_hour,
       s AS window_start_ms, t AS window_end_ms, t AS emitted_ms
FROM counted ASOF JOIN starts ON n >= opener
