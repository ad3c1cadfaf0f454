-- Replies with `obj`, the reply if it is a JSON object, and `url`, its links at the top and inside.
SELECT *, [CASE WHEN json_type(obj, k) = 'VARCHAR' THEN nullif(obj ->> k, '') END
           FOR k IN ['$.pdfUrl', '$.body.pdfUrl']] AS url
FROM (SELECT *, CASE WHEN json_valid(reply) THEN reply::JSON END AS parsed,
             CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS obj
      FROM render_replies)
