WITH offered AS (
    SELECT 'export' AS origin, id AS origin_key, id, appointment_id, amount, status, pdf_url,
           patient_id, created_at
    FROM invoices
    UNION ALL
    SELECT 'draft', msg_offset, NULL, appointment_id, amount, status, NULL, patient_id,
           TIMESTAMPTZ '2024-07-01 00:00:00+00'
    FROM @invoice_drafts
), judged AS (
    SELECT *, CASE WHEN appointment_id IS NULL OR amount IS NULL OR status IS NULL THEN 'null_value'
                   WHEN length(appointment_id) > 255 OR length(patient_id) > 255
                        OR length(status) > 50 THEN 'too_long'
                   ELSE 'stored' END AS outcome
    FROM offered
)
SELECT origin, origin_key, outcome,
       coalesce(id, coalesce(max(id) OVER (), 0)
                    + row_number() OVER (PARTITION BY origin ORDER BY origin_key)) AS id,
       appointment_id, amount, status, pdf_url, patient_id, created_at
FROM judged WHERE outcome = 'stored'
UNION ALL BY NAME
SELECT origin, origin_key, outcome FROM judged WHERE outcome <> 'stored'
