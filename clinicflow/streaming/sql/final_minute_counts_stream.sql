-- For messages that all arrive in one batch, so that none is behind the watermark.
SELECT * FROM @bookings_per_minute_stream
WHERE window_end <= (SELECT max(arrival_ts) FROM @valid_messages) - INTERVAL 5 SECOND
