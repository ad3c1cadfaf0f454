SELECT coalesce(p.invoice_id, id) AS invoice_id, count(DISTINCT paid_at) AS calls,
       min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
       CASE WHEN id IS NULL THEN 'unknown_invoice' WHEN calls = 0 THEN 'paid_without_call'
            WHEN first_paid_at < created_at THEN 'before_invoice'
            WHEN status <> 'PAID' THEN 'not_applied'
            WHEN calls > 1 THEN 'paid_repeatedly' ELSE 'ok' END AS verdict
FROM payments p FULL JOIN invoices ON p.invoice_id = id
WHERE p.invoice_id IS NOT NULL OR status = 'PAID'
GROUP BY p.invoice_id, id, status, created_at
