SELECT p.id AS patient_id, name, a.id AS appointment_id, visit_no, doctor_id, slot_time,
       i.id AS invoice_id, amount, status
FROM @patient_objects p
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY slot_time NULLS LAST, id)
                     AS visit_no
           FROM appointments) a ON a.patient_id = p.id
LEFT JOIN invoices i ON i.appointment_id = a.id::VARCHAR
