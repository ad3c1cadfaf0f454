WITH busy AS (
    SELECT date_trunc('hour', arrival_ts) AS busy_hour, count(*) AS n, max(avg_per_hour) AS peak,
           arg_max(total_events, msg_offset) AS last_total,
           arg_max_null(avg_per_hour, msg_offset) AS last_rate
    FROM @metric_messages_parse
    WHERE total_events IS NOT NULL
    GROUP BY 1
)
SELECT hour_start, CASE WHEN hour_start = busy_hour THEN n ELSE 0 END AS readings,
       CASE WHEN hour_start = busy_hour THEN peak END AS peak_rate, last_total, last_rate
FROM (SELECT unnest(generate_series(min(busy_hour), max(busy_hour), INTERVAL 1 HOUR)) AS hour_start
      FROM busy)
ASOF JOIN busy ON hour_start >= busy_hour
