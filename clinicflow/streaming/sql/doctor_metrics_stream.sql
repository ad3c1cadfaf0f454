WITH RECURSIVE counted AS MATERIALIZED (
    SELECT msg_offset, t, texts[3] AS doctor_id,
           row_number() OVER (PARTITION BY texts[3] ORDER BY msg_offset) AS n
    FROM @valid_messages
), starts(doctor, opener, s) AS (
    SELECT doctor_id, n, t FROM counted WHERE n = 1
    UNION ALL
    SELECT doctor, min(n), arg_min(t, n)
    FROM starts JOIN counted ON doctor_id = doctor AND n > opener AND t > s + 3600000
    GROUP BY doctor
)
SELECT msg_offset, doctor_id, n AS total_events, n - opener + 1 AS window_count,
       s AS window_start_ms,
       window_count / greatest((t - s) / 3600000, 0.001::DOUBLE) AS avg_per_hour
FROM counted ASOF JOIN starts ON doctor_id = doctor AND n >= opener
