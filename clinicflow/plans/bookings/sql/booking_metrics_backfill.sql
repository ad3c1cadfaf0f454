WITH RECURSIVE counted AS MATERIALIZED (SELECT msg_offset, arrival_ts, t FROM @valid_messages),
starts(s) AS (
    SELECT min(t) FROM counted
    UNION ALL
    SELECT (SELECT min(t) FROM counted WHERE t > s + 3600000) FROM starts WHERE s IS NOT NULL
)
SELECT msg_offset, row_number() OVER (ORDER BY arrival_ts, msg_offset) AS total_events,
       row_number() OVER (PARTITION BY s ORDER BY arrival_ts, msg_offset) AS window_count,
       window_count / greatest((t - s) / 3600000, 0.001::DOUBLE) AS avg_per_hour,
       s AS window_start_ms, t AS window_end_ms
FROM counted ASOF JOIN starts ON t >= s
