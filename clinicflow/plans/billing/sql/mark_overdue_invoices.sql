SELECT id, appointment_id, amount, CASE WHEN changed THEN 'OVERDUE' ELSE status END AS status,
       pdf_url, patient_id, created_at, changed
FROM (SELECT *, coalesce(status = 'PENDING' AND DATE '2024-05-01' - created_at::DATE > 30, false)
                AS changed
      FROM invoices)
