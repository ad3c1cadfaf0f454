SELECT coalesce(patient_id, '') AS patient_id, count(*) AS open_invoices,
       max(age)::INT AS oldest_days,
       coalesce(sum(amount) FILTER (age <= 30), 0)::DECIMAL(20, 2) AS days_0_30,
       coalesce(sum(amount) FILTER (age BETWEEN 31 AND 60), 0)::DECIMAL(20, 2) AS days_31_60,
       coalesce(sum(amount) FILTER (age BETWEEN 61 AND 90), 0)::DECIMAL(20, 2) AS days_61_90,
       coalesce(sum(amount) FILTER (age > 90), 0)::DECIMAL(20, 2) AS days_over_90,
       sum(amount)::DECIMAL(20, 2) AS balance
FROM (SELECT *, greatest(coalesce(DATE '2024-05-01' - created_at::DATE, 0), 0) AS age FROM invoices)
WHERE status IN ('PENDING', 'OVERDUE')
GROUP BY 1
