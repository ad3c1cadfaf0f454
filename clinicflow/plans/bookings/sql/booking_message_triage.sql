SELECT msg_offset,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN strict IS NULL THEN 'malformed'
            WHEN obj IS NULL THEN 'not_object' ELSE 'object' END AS shape,
       CASE WHEN obj IS NOT NULL THEN coalesce(list_aggregate(
           [k FOR k IN ['event', 'appointmentId', 'patientId', 'doctorId', 'time']
            IF NOT list_contains(json_keys(obj), k)], 'string_agg', ','), '') END AS missing_keys,
       missing_keys IS NOT DISTINCT FROM '' AS counted,
       (obj ->> 'event') IS NOT DISTINCT FROM 'AppointmentCreated' AS priced
FROM @message_objects
