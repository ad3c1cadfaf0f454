-- The dated invoices that were paid, with when: never before the invoice itself.
SELECT id, amount, created_at, greatest(min(paid_at), created_at) AS collected_at,
       (epoch_us(collected_at) - epoch_us(created_at)) / 3600e6 AS delay_hours
FROM invoices JOIN payments ON invoice_id = id
WHERE created_at IS NOT NULL
GROUP BY id, amount, created_at
