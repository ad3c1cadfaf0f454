SELECT time_bucket(INTERVAL 5 MINUTE, arrival_ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS bookings_per_hour
FROM (SELECT arrival_ts, unnest(range(0, 60, 5)) AS back FROM @valid_messages)
GROUP BY 1
