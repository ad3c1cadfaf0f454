WITH visits AS (
    SELECT patient_id, slot_time, min(slot_time) OVER (PARTITION BY patient_id) AS first_slot,
           strftime(first_slot, '%Y-%m') AS cohort_month
    FROM appointments
    WHERE slot_time IS NOT NULL AND patient_id IN (SELECT id FROM patients)
), sizes AS (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_month, date_diff('month', first_slot, slot_time)::INT AS months_later,
       count(DISTINCT patient_id) AS active_patients, cohort_size,
       active_patients / cohort_size AS retention
FROM visits JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 4
