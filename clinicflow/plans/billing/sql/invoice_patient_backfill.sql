SELECT i.id, appointment_id, amount, status, pdf_url,
       coalesce(nullif(i.patient_id, ''), nullif(a.patient_id, ''), i.patient_id) AS patient_id,
       created_at,
       CASE WHEN i.patient_id <> '' THEN 'kept' WHEN a.patient_id <> '' THEN 'filled'
            ELSE 'unresolved' END AS outcome
FROM invoices i LEFT JOIN appointments a ON a.id::VARCHAR = appointment_id
