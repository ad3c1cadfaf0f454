-- The rendered documents, apart from their sizes.
SELECT 'invoices/invoice_' || appointment_id || '.pdf' AS object_key,
       'https://docs.example/' || object_key AS url, 'application/pdf' AS content_type,
       concat_ws(chr(10), 'INVOICE', 'Invoice ID: ' || appointment_id, 'Date: ' || invoice_date,
                 'Patient ID: ' || coalesce(patient_id, 'null'), 'Amount Due: $' || amount,
                 'Status: PENDING') AS page_text
FROM @invoice_drafts
WHERE reject_reason IS NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY appointment_id)
