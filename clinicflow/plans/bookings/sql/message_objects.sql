-- Booking messages with `obj`, the payload if it is a JSON object without a repeated key.
SELECT *, CASE WHEN len(json_keys(parsed)) = list_unique(json_keys(parsed)) THEN parsed END
           AS strict,
       CASE WHEN json_type(strict) = 'OBJECT' THEN strict END AS obj
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed
      FROM booking_messages)
