WITH updates AS (
    SELECT msg_offset,
           CASE WHEN json_type(obj, 'totalAppointments') IN ('BIGINT', 'UBIGINT')
                THEN nullif(TRY_CAST(obj ->> 'totalAppointments' AS BIGINT), 0) END AS total,
           CASE WHEN json_type(obj, 'popularDoctor') = 'VARCHAR'
                THEN nullif(obj ->> 'popularDoctor', '') END AS doctor
    FROM @result_objects
    WHERE (obj ->> 'type') = 'analytics-update'
)
SELECT patient_count,
       coalesce((SELECT arg_max(total, msg_offset) FROM updates), appointment_count)
           AS appointment_count,
       total_revenue,
       coalesce((SELECT arg_max(doctor, msg_offset) FROM updates), 'N/A') AS popular_doctor
FROM @dashboard_summary
