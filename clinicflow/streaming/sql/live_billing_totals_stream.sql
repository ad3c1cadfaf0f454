SELECT status_class, count(id) AS invoice_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total
FROM (SELECT unnest(['PAID', 'PENDING', 'OVERDUE', 'OTHER']) AS status_class)
LEFT JOIN @pay_invoices
  ON status_class = CASE WHEN status IN ('PAID', 'PENDING', 'OVERDUE') THEN status ELSE 'OTHER' END
GROUP BY status_class
