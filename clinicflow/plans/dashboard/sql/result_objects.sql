-- Messages on the results topic with `obj`, the payload if it is JSON without a repeated key.
SELECT *, CASE WHEN len(json_keys(parsed)) = list_unique(json_keys(parsed)) THEN parsed END AS obj
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed FROM metric_messages)
