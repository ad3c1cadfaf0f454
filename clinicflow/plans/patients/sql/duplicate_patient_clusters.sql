WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT id, kind, lower(trim(obj ->> kind, ' ')) AS contact
    FROM (SELECT *, unnest(['phone', 'email']) AS kind FROM @patient_objects)
    WHERE json_type(obj -> kind) = 'VARCHAR' AND contact <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.id AS here, b.id AS there FROM contacts a
           JOIN contacts b USING (kind, contact)
), reached(id, other) AS (
    SELECT id, id FROM patients
    UNION
    SELECT id, there FROM reached JOIN links ON other = here
)
SELECT id, min(other) AS master_id, count(*) AS cluster_size FROM reached GROUP BY id
