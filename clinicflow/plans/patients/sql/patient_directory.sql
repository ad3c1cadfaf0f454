SELECT id, left(id, 8) || '...' AS short_id, obj ->> 'name' AS name, obj ->> 'age' AS age_text,
       TRY_CAST((m.sign || '1')::HUGEINT * TRY_CAST(m.digits AS UBIGINT) AS INT) AS age,
       obj ->> 'gender' AS gender
FROM (SELECT id, obj,
             regexp_extract(obj ->> 'age', '^[\pZ\t-\r\x85]*([+-]?)(0[xX][0-9a-fA-F]*|\d+)',
                                     ['sign', 'digits']) AS m
      FROM @patient_objects)
