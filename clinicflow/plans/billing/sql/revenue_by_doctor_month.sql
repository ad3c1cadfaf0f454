SELECT ['doctor_month', 'doctor', 'month', 'total'][grouping(d, m) + 1] AS grain,
       coalesce(d, 'ALL') AS doctor_id, coalesce(m, 'ALL') AS invoice_month,
       count(*) AS invoice_count,
       sum(amount)::DECIMAL(20, 2) AS billed,
       coalesce(sum(amount) FILTER (status = 'PAID'), 0)::DECIMAL(20, 2) AS paid,
       coalesce(sum(amount) FILTER (status = 'PENDING'), 0)::DECIMAL(20, 2) AS pending,
       coalesce(sum(amount) FILTER (status = 'OVERDUE'), 0)::DECIMAL(20, 2) AS overdue
FROM (SELECT amount, status, coalesce(doctor_id, '') AS d,
             coalesce(strftime(created_at, '%Y-%m'), 'none') AS m
      FROM invoices LEFT JOIN appointments a ON a.id::VARCHAR = appointment_id)
GROUP BY CUBE (d, m)
HAVING count(*) > 0
