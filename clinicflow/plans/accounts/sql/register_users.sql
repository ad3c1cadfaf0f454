WITH checked AS (
    SELECT seq, obj ->> 'email' AS email, obj ->> 'passwordHash' AS secret,
           CASE WHEN obj IS NULL THEN 'bad_body'
                WHEN '' IN (coalesce(email, ''), coalesce(secret, '')) THEN 'missing_field'
                WHEN length(email) > 255 OR length(secret) > 255 THEN 'too_long' END AS flaw
    FROM @request_objects
    WHERE route = 'POST /register'
), judged AS (
    SELECT seq, email,
           coalesce(flaw, CASE WHEN seq > min(seq) OVER (PARTITION BY email, flaw)
                                 OR EXISTS (FROM user_accounts u WHERE u.email = checked.email)
                               THEN 'email_taken' ELSE 'registered' END) AS outcome
    FROM checked
)
SELECT *, CASE WHEN outcome = 'registered'
               THEN (SELECT coalesce(max(id), 0) FROM user_accounts)
                    + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS user_id
FROM judged
