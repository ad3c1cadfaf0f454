SELECT (SELECT count(*) FROM patients) AS patient_count,
       (SELECT count(*) FROM appointments) AS appointment_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_revenue,
       '$' || rtrim(rtrim(format('{:,.2f}', total_revenue), '0'), '.') AS revenue_text
FROM invoices
