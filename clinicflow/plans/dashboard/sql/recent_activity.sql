WITH activities AS (
    SELECT 'patient_registered' AS kind, seq AS ref_id, received_at AS happened_at
    FROM @request_objects WHERE route = 'POST /patients' AND obj IS NOT NULL
    UNION SELECT 'appointment_booked', msg_offset, arrival_ts FROM @created_messages
    UNION SELECT 'invoice_created', id, created_at FROM invoices WHERE created_at IS NOT NULL
    UNION SELECT 'invoice_paid', invoice_id, paid_at FROM payments WHERE invoice_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY happened_at DESC, kind, ref_id DESC)::INT AS feed_position, *
FROM (SELECT * FROM activities
      QUALIFY row_number() OVER (PARTITION BY kind ORDER BY happened_at DESC, ref_id DESC) <= 3)
