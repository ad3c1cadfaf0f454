-- The messages that analytics counts, with their time in milliseconds and their fields as text.
SELECT msg_offset, arrival_ts, obj, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS t,
       [CASE WHEN json_type(obj -> k) IN ('OBJECT', 'ARRAY') THEN ''
             ELSE coalesce(obj ->> k, 'null') END
        FOR k IN ['event', 'patientId', 'doctorId', 'time']] AS texts
FROM @message_objects
WHERE list_has_all(json_keys(obj), ['event', 'appointmentId', 'patientId', 'doctorId', 'time'])
