WITH RECURSIVE booked AS MATERIALIZED (
    SELECT seq, appointment_id, price, floor(epoch_us(received_at) / 1000)::BIGINT AS t,
           row_number() OVER (ORDER BY seq) AS n
    FROM @book_appointments JOIN api_requests USING (seq) JOIN @doctor_prices USING (doctor_id)
), starts(opener, s) AS (
    SELECT n, t FROM booked WHERE n = 1
    UNION ALL
    SELECT min(n), arg_min(t, n) FROM starts
           JOIN booked ON n > opener AND t > s + 3600000 GROUP BY opener
)
SELECT seq, appointment_id,
       CASE WHEN price IS NOT NULL
            THEN (SELECT coalesce(max(id), 0) FROM invoices) + count(price) OVER (ORDER BY seq)
       END AS invoice_id,
       price AS amount, n AS total_events, s AS window_start_ms,
       (n - opener + 1) / greatest((t - s) / 3600000, 0.001::DOUBLE) AS avg_per_hour
FROM booked ASOF JOIN starts ON n >= opener
