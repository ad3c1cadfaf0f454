SELECT a.id, patient_id, p.name AS patient_name, doctor_id, slot_time,
       row_number() OVER (PARTITION BY doctor_id ORDER BY slot_time, a.id) AS queue_position
FROM appointments a LEFT JOIN @patient_objects p ON p.id = a.patient_id
WHERE slot_time >= TIMESTAMP '2024-07-01'
