-- Requests with `obj`, the body if it is a JSON object without a repeated key.
SELECT *, CASE WHEN json_type(parsed) = 'OBJECT'
                AND len(json_keys(parsed)) = list_unique(json_keys(parsed)) THEN parsed END AS obj
FROM (SELECT *, CASE WHEN json_valid(request_body) THEN request_body::JSON END AS parsed
      FROM api_requests)
