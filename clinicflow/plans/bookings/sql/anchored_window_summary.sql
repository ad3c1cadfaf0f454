SELECT row_number() OVER (ORDER BY window_start_ms) AS window_no, window_start_ms,
       max(window_end_ms) AS last_event_ms, count(*) AS event_count,
       arg_max(avg_per_hour, total_events) AS closing_rate,
       window_start_ms - lag(max(window_end_ms)) OVER (ORDER BY window_start_ms) AS idle_before_ms
FROM @booking_metrics_backfill
GROUP BY window_start_ms
