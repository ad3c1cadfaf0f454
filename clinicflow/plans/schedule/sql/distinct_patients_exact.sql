-- The true counts that the sketches estimate.
SELECT ['doctor_month', 'doctor', 'month', 'total'][grouping(d, m) + 1] AS grain,
       coalesce(d, 'ALL') AS doctor_id, coalesce(m, 'ALL') AS slot_month,
       count(*) AS appointment_count, count(DISTINCT patient_id) AS patient_count
FROM (SELECT patient_id, doctor_id AS d, strftime(slot_time, '%Y-%m') AS m FROM appointments)
WHERE d <> '' AND patient_id <> '' AND m IS NOT NULL
GROUP BY CUBE (d, m)
HAVING count(*) > 0
