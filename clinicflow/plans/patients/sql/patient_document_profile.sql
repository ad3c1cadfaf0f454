WITH members AS (
    SELECT e.key AS field_name, CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' END AS content,
           CASE WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(e.type) END AS json_type
    FROM @patient_objects p, json_each(p.obj) e
)
SELECT field_name, json_type, count(*) AS patient_count,
       count(*) / (SELECT count(*) FROM patients) AS share,
       nullif(count(DISTINCT content), 0) AS distinct_values,
       sum((content = '')::INT)::BIGINT AS empty_values, max(length(content))::INT AS max_length
FROM members
GROUP BY field_name, json_type
