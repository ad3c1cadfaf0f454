-- The price for every doctor id on a booking, in a message or in a request, and for a null one.
WITH parts AS (
    SELECT doctor_id,
           regexp_extract(doctor_id, '^[\pZ\t-\r\x85]*([+-]?)(0[xX][0-9a-fA-F]*|\d+)',
                          ['sign', 'digits']) AS m
    FROM (SELECT doctor_id FROM appointments UNION SELECT doctor_id FROM @created_messages
          UNION SELECT obj ->> 'doctorId' FROM @request_objects UNION SELECT NULL)
)
SELECT doctor_id,
       CASE WHEN regexp_full_match(coalesce(m.digits, ''), '(0[xX])?0*') THEN 60
            ELSE TRY_CAST(50 + (m.sign || '10')::HUGEINT * TRY_CAST(m.digits AS UBIGINT)
                              AS DECIMAL(10, 2))
       END::DECIMAL(10, 2) AS price
FROM parts
