SELECT msg_offset,
       (SELECT coalesce(max(id), 0) FROM invoices) + row_number() OVER (ORDER BY msg_offset) AS id,
       appointment_id, patient_id, amount, status, created_at
FROM (SELECT * FROM @invoice_stream
      WHERE appointment_id NOT IN (SELECT appointment_id FROM invoices)
      QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY appointment_id))
