SELECT msg_offset, arrival_ts, texts[1] AS event_name,
       CASE WHEN (obj -> 'appointmentId')::VARCHAR = 'true' THEN 1
            WHEN regexp_full_match(obj ->> 'appointmentId',
                                   '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN coalesce(TRY_CAST(trunc(TRY_CAST(obj ->> 'appointmentId' AS DECIMAL(38, 18)))
                                       AS BIGINT), 0)
            ELSE 0 END AS appointment_id,
       texts[2] AS patient_id, texts[3] AS doctor_id, texts[4] AS slot_text
FROM @valid_messages
