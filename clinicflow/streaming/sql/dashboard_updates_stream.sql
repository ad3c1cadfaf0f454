WITH counted AS (
    SELECT msg_offset, nullif(doctor_id, '') AS doctor,
           row_number() OVER (PARTITION BY doctor_id ORDER BY msg_offset) AS n
    FROM @created_messages
)
SELECT msg_offset, total_appointments, best.doctor AS popular_doctor,
       coalesce(-best.n, 0) AS popular_count
FROM (SELECT msg_offset, row_number() OVER (ORDER BY msg_offset) AS total_appointments,
             min({'n': -n, 'doctor': doctor}) FILTER (doctor IS NOT NULL) OVER (ORDER BY msg_offset)
                 AS best
      FROM counted)
