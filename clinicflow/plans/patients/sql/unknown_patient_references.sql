SELECT patient_id, count(*) FILTER (amount IS NULL) AS appointment_count,
       count(amount) AS invoice_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS billed,
       (SELECT min(id) FROM patients
        WHERE lower(trim(id, ' ')) = lower(trim(patient_id, ' '))) AS suggested_id
FROM (SELECT patient_id, amount FROM invoices UNION ALL SELECT patient_id, NULL FROM appointments)
WHERE patient_id <> '' AND patient_id NOT IN (SELECT id FROM patients)
GROUP BY patient_id
