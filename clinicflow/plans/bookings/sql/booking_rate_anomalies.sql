WITH counts AS (
    SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS n
    FROM @valid_messages GROUP BY 1
), hourly AS (
    SELECT hour_start, coalesce(n, 0) AS bookings, strftime(hour_start, '%w %H') AS peers
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
                 AS hour_start FROM counts)
    LEFT JOIN counts USING (hour_start)
), levels AS (SELECT *, median(bookings) OVER (PARTITION BY peers) AS typical FROM hourly)
SELECT hour_start, bookings, typical,
       greatest(median(abs(bookings - typical)) OVER (PARTITION BY peers), 1) AS spread,
       (bookings - typical) / spread AS score,
       CASE WHEN score > 5 THEN 'rush' WHEN score < -5 THEN 'lull' ELSE 'normal' END AS verdict
FROM levels
