SELECT *, (floor(epoch_us(newest_before) / 1000) - floor(epoch_us(arrival_ts) / 1000))::BIGINT
           AS late_ms
FROM (SELECT msg_offset, arrival_ts,
             max(arrival_ts) OVER (ORDER BY msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                                       AS newest_before
      FROM booking_messages)
WHERE late_ms > 5000
