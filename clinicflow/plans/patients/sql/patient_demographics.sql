WITH people AS (
    SELECT CASE WHEN floor(age) BETWEEN 0 AND 17 THEN '0-17'
                WHEN floor(age) BETWEEN 18 AND 39 THEN '18-39'
                WHEN floor(age) BETWEEN 40 AND 64 THEN '40-64'
                WHEN floor(age) BETWEEN 65 AND 120 THEN '65-120' ELSE 'unknown' END AS band,
           CASE WHEN (obj ->> 'gender') IN ('Male', 'Female', 'Other') THEN obj ->> 'gender'
                ELSE 'unknown' END AS stated,
           (SELECT count(*) FROM appointments WHERE patient_id = p.id) AS visits,
           (SELECT coalesce(sum(amount), 0) FROM invoices WHERE patient_id = p.id) AS amount
    FROM @patient_objects p
)
SELECT coalesce(band, 'ALL') AS age_band, coalesce(stated, 'ALL') AS gender,
       count(*) AS patient_count,
       sum(visits)::BIGINT AS appointment_count, sum(amount)::DECIMAL(20, 2) AS billed
FROM people
GROUP BY CUBE (band, stated)
HAVING count(*) > 0
