WITH pairs AS (
    SELECT record_ref, from_seq, doc,
           lag(CASE WHEN json_valid(doc) THEN doc::JSON END)
               OVER (PARTITION BY record_ref ORDER BY version_no) AS earlier
    FROM @patient_version_history
), fields AS (
    SELECT *, unnest(json_keys(earlier)) AS field_name FROM pairs
    WHERE len(json_keys(earlier)) = list_unique(json_keys(earlier))
), compared AS (
    SELECT *, earlier -> ('/' || field_name) AS old, doc ->> ('/' || field_name) AS new FROM fields
)
SELECT from_seq AS seq, field_name, record_ref[4:] AS patient_id,
       CASE WHEN json_type(old) = 'OBJECT' AND len(json_keys(old)) > 1
            THEN '{' || list_aggregate([to_json(k) || ':' || (old -> k)
                                            FOR k IN list_sort(json_keys(old))],
                                       'string_agg', ',') || '}'
            ELSE old ->> '$' END AS lost_value
FROM compared
WHERE field_name <> 'id' AND json_type(old) <> 'NULL' AND new IS NULL
