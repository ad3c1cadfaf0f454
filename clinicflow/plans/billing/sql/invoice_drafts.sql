SELECT msg_offset, appointment_id, patient_id, price AS amount,
       strftime(arrival_ts, '%Y-%m-%d') AS invoice_date, 'PENDING' AS status,
       CASE WHEN appointment_id IS NULL THEN 'no_appointment_id'
            WHEN length(appointment_id) > 255 THEN 'appointment_id_too_long'
            WHEN length(patient_id) > 255 THEN 'patient_id_too_long'
            WHEN price IS NULL THEN 'amount_overflow' END AS reject_reason
FROM @created_messages m JOIN @doctor_prices p ON m.doctor_id IS NOT DISTINCT FROM p.doctor_id
