WITH leads AS (
    SELECT doctor_id,
           floor((epoch_us(slot_time) - epoch_us(min(arrival_ts))) / 60e6)::BIGINT AS wait
    FROM appointments a JOIN (SELECT appointment_id, arrival_ts FROM @created_messages)
      ON appointment_id = a.id::VARCHAR
    WHERE doctor_id <> '' AND slot_time IS NOT NULL
    GROUP BY a.id, doctor_id, slot_time
)
SELECT doctor_id, count(*) AS appointment_count, count(*) FILTER (wait < 0) AS backdated,
       avg(wait) AS mean_minutes, list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_minutes,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_minutes
FROM leads
GROUP BY doctor_id
