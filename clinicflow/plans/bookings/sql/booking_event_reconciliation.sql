WITH per_id AS (
    SELECT coalesce(a.id::VARCHAR, m.appointment_id) AS appointment_ref, a.id,
           count(msg_offset) AS message_count,
           bool_or(a.patient_id IS DISTINCT FROM m.patient_id
                   OR a.doctor_id IS DISTINCT FROM m.doctor_id) AS differs
    FROM appointments a
    FULL JOIN (SELECT * FROM @created_messages WHERE appointment_id IS NOT NULL) m
      ON a.id::VARCHAR = m.appointment_id
    GROUP BY 1, 2
)
SELECT appointment_ref, message_count,
       CASE WHEN id IS NULL THEN 'no_row'
            WHEN message_count = 0 AND id < (SELECT min(id) FROM per_id WHERE message_count > 0)
            THEN 'expired'
            WHEN message_count = 0 THEN 'no_event' WHEN differs THEN 'differs'
            WHEN message_count > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM per_id
