SELECT id, appointment_id, amount, status,
       first_value(id) OVER (PARTITION BY appointment_id ORDER BY status <> 'PAID', id) AS kept_id,
       CASE WHEN status = 'PAID' THEN 'refund' ELSE 'cancel' END AS remedy
FROM invoices
QUALIFY id <> kept_id
