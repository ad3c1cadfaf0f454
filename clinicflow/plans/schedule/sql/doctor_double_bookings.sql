SELECT doctor_id, slot_time, count(*) AS bookings,
       count(DISTINCT nullif(patient_id, '')) AS patient_count, min(id) AS first_id,
       max(id) AS last_id
FROM appointments
WHERE doctor_id <> '' AND slot_time IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
