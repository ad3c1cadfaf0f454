WITH sums AS (
    SELECT coalesce(sum(amount) FILTER (status = 'PAID'), 0)::DECIMAL(20, 2) AS paid_total,
           coalesce(sum(amount) FILTER (status = 'PENDING'), 0)::DECIMAL(20, 2) AS pending_total,
           coalesce(sum(amount) FILTER (status = 'OVERDUE'), 0)::DECIMAL(20, 2) AS overdue_total
    FROM invoices
)
SELECT * EXCLUDE (shown), shown[1] AS paid_text, shown[2] AS pending_text, shown[3] AS overdue_text
FROM (SELECT *, ['$' || rtrim(rtrim(format('{:,.2f}', x), '0'), '.')
                 FOR x IN [paid_total, pending_total, overdue_total]] AS shown FROM sums)
