-- The current upload of each key.
SELECT *, sha256(file_bytes) AS sha256, octet_length(file_bytes) AS size_bytes,
       nullif(regexp_extract(object_key, '^lab-reports/([^/]+)/([^/]+)$', 1), '') AS patient_id,
       nullif(regexp_extract(object_key, '^lab-reports/([^/]+)/([^/]+)$', 2), '') AS file_name
FROM lab_uploads
QUALIFY row_number()
    OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, sha256(file_bytes) DESC) = 1
