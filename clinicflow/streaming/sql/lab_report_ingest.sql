SELECT object_key, patient_id, file_name, uploaded_at, size_bytes, sha256,
       CASE WHEN patient_id IS NULL THEN 'bad_path'
            WHEN file_bytes[1:5] <> '%PDF-'::BLOB THEN 'not_pdf'
            WHEN patient_id NOT IN (SELECT id FROM patients) THEN 'unknown_patient'
            ELSE 'attached' END AS outcome
FROM @current_uploads
