SELECT date_trunc('minute', arrival_ts) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS bookings
FROM @valid_messages
GROUP BY 1
