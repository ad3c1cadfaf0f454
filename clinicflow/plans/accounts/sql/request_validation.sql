WITH rules(route, required) AS (
    VALUES ('POST /appointments', ['patientId', 'doctorId', 'time']),
           ('POST /patients', ['name', 'age']),
           ('POST /register', ['email', 'passwordHash']),
           ('POST /login', ['email', 'passwordHash'])
), checked AS (
    SELECT *, [k FOR k IN required IF coalesce(obj ->> k, '') = ''] AS unfilled
    FROM @request_objects JOIN rules USING (route)
)
SELECT seq, route, obj IS NOT NULL AS readable,
       coalesce(list_aggregate(unfilled, 'string_agg', ','), '') AS lacking,
       lacking = '' AS accepted
FROM checked
