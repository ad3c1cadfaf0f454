WITH counts AS (
    SELECT arrival_ts::DATE AS booking_date, count(*) AS n FROM @valid_messages GROUP BY 1
), days AS (
    SELECT booking_date, coalesce(n, 0) AS bookings
    FROM (SELECT unnest(generate_series(min(booking_date), max(booking_date), INTERVAL 1 DAY))::DATE
                 AS booking_date FROM counts)
    LEFT JOIN counts USING (booking_date)
)
SELECT booking_date, bookings,
       (sum(bookings) OVER (ORDER BY booking_date))::BIGINT AS running_total,
       avg(bookings) OVER (ORDER BY booking_date ROWS 6 PRECEDING) AS avg_7_days,
       bookings / nullif(lag(bookings, 7) OVER (ORDER BY booking_date), 0) - 1 AS week_change
FROM days
