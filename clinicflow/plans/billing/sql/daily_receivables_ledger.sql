WITH moves AS (
    SELECT created_at::DATE AS ledger_date, amount AS up, 0 AS down FROM invoices
    WHERE created_at IS NOT NULL
    UNION ALL
    SELECT collected_at::DATE, 0, amount FROM @first_payments
)
SELECT ledger_date, coalesce(sum(up), 0)::DECIMAL(20, 2) AS billed,
       coalesce(sum(down), 0)::DECIMAL(20, 2) AS collected,
       (sum(sum(up - down)) OVER (ORDER BY ledger_date))::DECIMAL(20, 2) AS outstanding
FROM (SELECT unnest(generate_series(min(ledger_date), max(ledger_date), INTERVAL 1 DAY))::DATE
             AS ledger_date FROM moves)
LEFT JOIN moves USING (ledger_date)
GROUP BY ledger_date
