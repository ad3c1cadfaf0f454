-- What the segments are made from.
SELECT id, (SELECT count(*) FROM appointments WHERE patient_id = p.id) AS visits,
       (SELECT count(DISTINCT nullif(doctor_id, '')) FROM appointments WHERE patient_id = p.id)
           AS doctor_count,
       (SELECT coalesce(sum(amount), 0) FROM invoices WHERE patient_id = p.id)::DECIMAL(20, 2)
           AS billed
FROM patients p
