WITH writes AS (
    SELECT CASE WHEN NOT json_exists(obj, 'id') AND route = 'POST /patients' THEN 'new:' || seq
                WHEN NOT json_exists(obj, 'id') THEN 'id:' || nullif(path_id, '')
                WHEN json_type(obj, 'id') = 'VARCHAR' THEN 'id:' || nullif(obj ->> 'id', '')
           END AS record_ref, request_body AS doc, seq AS from_seq, received_at AS valid_from
    FROM @request_objects
    WHERE route IN ('POST /patients', 'PATCH /patients/:id') AND obj IS NOT NULL
    UNION ALL
    SELECT 'id:' || id, doc, NULL, NULL FROM patients
)
SELECT record_ref, row_number() OVER in_order AS version_no, doc, from_seq, valid_from,
       lead(from_seq) OVER in_order AS to_seq, to_seq IS NULL AS is_current
FROM writes
WHERE record_ref IS NOT NULL
WINDOW in_order AS (PARTITION BY record_ref ORDER BY from_seq NULLS FIRST)
