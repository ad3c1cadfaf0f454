WITH per_id AS (
    SELECT coalesce(a.id::VARCHAR, appointment_id) AS appointment_ref, a.id, price AS expected,
           count(i.id) AS invoice_count, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS billed
    FROM appointments a JOIN @doctor_prices p ON a.doctor_id IS NOT DISTINCT FROM p.doctor_id
    FULL JOIN invoices i ON a.id::VARCHAR = appointment_id
    GROUP BY 1, 2, 3
)
SELECT appointment_ref, invoice_count, billed, expected,
       CASE WHEN id IS NULL THEN 'no_appointment'
            WHEN invoice_count = 0 AND id > (SELECT max(id) FROM per_id WHERE invoice_count > 0)
            THEN 'not_yet'
            WHEN invoice_count = 0 THEN 'unbilled' WHEN invoice_count > 1 THEN 'billed_again'
            WHEN billed IS DISTINCT FROM expected THEN 'mispriced' ELSE 'ok' END AS verdict
FROM per_id
