-- What the late payment model predicts.
SELECT id, CASE WHEN created_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'train' ELSE 'test' END
           AS data_split,
       NOT EXISTS (FROM payments
                   WHERE invoice_id = id AND paid_at <= created_at + INTERVAL 720 HOUR) AS late
FROM invoices
WHERE created_at IS NOT NULL
