SELECT strftime(slot_time, '%Y-%m') AS period, count(DISTINCT doctor_id) AS active_doctors,
       count(*) AS appointment_count,
       count(DISTINCT doctor_id) FILTER (slot_time = first_slot) AS new_doctors
FROM (SELECT *, min(slot_time) OVER (PARTITION BY doctor_id) AS first_slot FROM appointments)
WHERE doctor_id <> '' AND slot_time IS NOT NULL
GROUP BY 1
UNION ALL
SELECT 'all', count(DISTINCT doctor_id), count(*), NULL FROM appointments WHERE doctor_id <> ''
