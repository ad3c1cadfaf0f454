WITH visits AS (
    SELECT *, (SELECT sum(amount) FROM invoices WHERE appointment_id = a.id::VARCHAR) AS amount,
           coalesce(slot_time > lag(slot_time) OVER (PARTITION BY patient_id ORDER BY slot_time)
                                + INTERVAL 720 HOUR, true) AS opens
    FROM appointments a
    WHERE patient_id <> '' AND slot_time IS NOT NULL
)
SELECT patient_id, episode_no, min(slot_time) AS first_slot, max(slot_time) AS last_slot,
       count(*) AS visits, count(DISTINCT nullif(doctor_id, '')) AS doctor_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS billed
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY patient_id ORDER BY slot_time))::BIGINT
                 AS episode_no
      FROM visits)
GROUP BY patient_id, episode_no
