SELECT sha256, size_bytes, count(*) AS key_count, min(object_key) AS first_key,
       count(DISTINCT patient_id) AS patient_count, patient_count > 1 AS misfiled
FROM @current_uploads
WHERE size_bytes > 0
GROUP BY sha256, size_bytes
HAVING count(*) > 1
