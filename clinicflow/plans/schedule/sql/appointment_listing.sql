SELECT id, row_number() OVER (ORDER BY slot_time DESC NULLS FIRST, id DESC) AS list_position,
       concat('Patient #', patient_id) AS patient_label,
       concat('Doctor #', doctor_id) AS doctor_label,
       strftime(slot_time, '%-m/%-d/%Y') AS slot_date,
       strftime(slot_time, '%-I:%M:%S %p') AS slot_clock,
       'Confirmed' AS status
FROM appointments
