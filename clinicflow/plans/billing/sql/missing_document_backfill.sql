SELECT id, max(id) OVER shared AS source_id,
       'https://docs.example/invoices/invoice_' || appointment_id || '.pdf' AS pdf_url,
       arg_max(concat_ws(chr(10), 'INVOICE', 'Invoice ID: ' || appointment_id,
                         'Date: ' || coalesce(strftime(created_at, '%Y-%m-%d'), '2024-05-01'),
                         'Patient ID: ' || coalesce(patient_id, 'null'), 'Amount Due: $' || amount,
                         'Status: ' || status), id) OVER shared AS page_text
FROM invoices
WHERE coalesce(invoices.pdf_url, '') = ''
WINDOW shared AS (PARTITION BY appointment_id)
