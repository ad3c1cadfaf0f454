SELECT seq, path_id AS patient_id, id IS NOT NULL AS found, doc
FROM api_requests LEFT JOIN patients ON id = path_id
WHERE route = 'GET /patients/:id'
