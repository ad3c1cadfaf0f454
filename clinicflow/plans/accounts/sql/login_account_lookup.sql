SELECT seq, email, outcome, CASE WHEN outcome = 'found' THEN id END AS user_id
FROM (
    SELECT seq, obj ->> 'email' AS email, id,
           CASE WHEN obj IS NULL THEN 'bad_body'
                WHEN '' IN (coalesce(obj ->> 'email', ''), coalesce(obj ->> 'passwordHash', ''))
                THEN 'missing_field'
                WHEN id IS NULL THEN 'unknown' ELSE 'found' END AS outcome
    FROM @request_objects
    LEFT JOIN (SELECT email AS stored, min(id) AS id FROM user_accounts GROUP BY 1)
      ON stored = (obj ->> 'email')
    WHERE route = 'POST /login'
)
