SELECT m.msg_offset, arrival_ts, reply_id,
       (epoch_us(replied_at) - epoch_us(arrival_ts)) // 1000 AS latency_ms,
       reply_id IS NULL AS timed_out
FROM @created_messages m
LEFT JOIN render_replies r
  ON r.msg_offset = m.msg_offset AND replied_at BETWEEN arrival_ts
      AND arrival_ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY m.msg_offset ORDER BY replied_at, reply_id) = 1
