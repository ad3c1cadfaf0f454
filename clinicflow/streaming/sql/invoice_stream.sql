SELECT msg_offset,
       (SELECT coalesce(max(id), 0) FROM invoices) + row_number() OVER (ORDER BY msg_offset) AS id,
       appointment_id, amount, status,
       'https://docs.example/invoices/invoice_' || appointment_id || '.pdf' AS pdf_url, patient_id,
       arrival_ts AS created_at
FROM @invoice_drafts JOIN booking_messages USING (msg_offset)
WHERE reject_reason IS NULL
