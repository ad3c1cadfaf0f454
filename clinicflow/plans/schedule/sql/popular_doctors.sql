WITH counts AS (
    SELECT period, doctor_id, count(*) AS bookings
    FROM (SELECT doctor_id, unnest(['all', strftime(slot_time, '%Y-%m')]) AS period
          FROM appointments)
    WHERE doctor_id <> '' AND period IS NOT NULL
    GROUP BY ALL
)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY bookings DESC, doctor_id)::INT
           AS place,
       doctor_id, bookings, bookings / sum(bookings) OVER (PARTITION BY period) AS share
FROM counts
QUALIFY place <= 5
