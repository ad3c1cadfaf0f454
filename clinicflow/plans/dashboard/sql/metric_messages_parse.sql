-- The metrics messages, with null for each field of the wrong type.
SELECT msg_offset, arrival_ts, whole[1] AS total_events,
       CASE WHEN json_type(obj, 'avgAppointmentsPerHour') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (obj ->> 'avgAppointmentsPerHour')::DOUBLE END AS avg_per_hour,
       whole[2] AS window_start_ms, whole[3] AS window_end_ms, whole[4] AS emitted_ms
FROM (
    SELECT *, [CASE WHEN json_type(obj -> k) IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(obj ->> k AS BIGINT) END
               FOR k IN ['totalEventsCreated', 'windowStartTime', 'windowEndTime', 'timestamp']]
                   AS whole
    FROM @result_objects
    WHERE (obj ->> 'metricType') = 'AppointmentAnalytics'
)
