SELECT msg_offset, total_events, avg_per_hour, window_start_ms, window_end_ms, emitted_ms,
       format('{:,}', coalesce(total_events, 0)) AS total_text,
       round(coalesce(avg_per_hour, 0)::VARCHAR::DECIMAL(38, 18), 1)::VARCHAR AS rate_text
FROM (SELECT max(msg_offset) AS msg_offset FROM @metric_messages_parse)
LEFT JOIN @metric_messages_parse USING (msg_offset)
