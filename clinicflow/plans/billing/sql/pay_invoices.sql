SELECT id, appointment_id, amount, CASE WHEN is_paid THEN 'PAID' ELSE i.status END AS status,
       pdf_url, patient_id, created_at, is_paid AND i.status <> 'PAID' AS changed
FROM (SELECT *, EXISTS (FROM payments WHERE invoice_id = id) AS is_paid FROM invoices) i
