SELECT replied_at::DATE AS reply_date,
       CASE WHEN obj IS NULL THEN 'unreadable'
            WHEN coalesce(url[1], url[2]) IS NOT NULL THEN 'linked'
            WHEN error_type IS NOT NULL THEN 'error' ELSE 'no_link' END AS outcome,
       error_type, count(*) AS replies, count(DISTINCT msg_offset) AS calls
FROM (SELECT *, CASE WHEN json_type(obj, 'errorType') = 'VARCHAR'
                     THEN nullif(obj ->> 'errorType', '') END AS error_type
      FROM @reply_objects)
GROUP BY ALL
