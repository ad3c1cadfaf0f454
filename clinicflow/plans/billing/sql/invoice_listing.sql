SELECT id, row_number() OVER (ORDER BY id DESC) AS list_position,
       coalesce(nullif(patient_id, ''), appointment_id) AS patient_ref, i.amount::DOUBLE AS amount,
       '$' || i.amount AS amount_text, status,
       CASE WHEN status IN ('PAID', 'PENDING', 'OVERDUE') THEN status ELSE 'OTHER' END
           AS status_class,
       status = 'PENDING' AS payable, pdf_url, coalesce(pdf_url, '') <> '' AS document_ready,
       coalesce(strftime(created_at, '%Y-%m-%d'), '2024-05-01') AS invoice_date
FROM invoices i
