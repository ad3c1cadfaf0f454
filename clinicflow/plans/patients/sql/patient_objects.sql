-- Patients with `obj`, the document if it is a JSON object without a repeated key, and its name.
SELECT *, CASE WHEN json_type(parsed) = 'OBJECT'
                AND len(json_keys(parsed)) = list_unique(json_keys(parsed)) THEN parsed END AS obj,
       CASE WHEN json_type(obj, 'name') = 'VARCHAR' THEN obj ->> 'name' END AS name,
       CASE WHEN json_type(obj, 'age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (obj ->> 'age')::DOUBLE END AS age
FROM (SELECT *, CASE WHEN json_valid(doc) THEN doc::JSON END AS parsed FROM patients)
