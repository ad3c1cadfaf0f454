-- What the return model predicts.
SELECT p.id, count(*) FILTER (slot_time < TIMESTAMP '2024-06-01') AS past_visits,
       count(*) FILTER (slot_time >= TIMESTAMP '2024-06-01'
                            AND slot_time < TIMESTAMP '2024-07-01') > 0
           AS returned
FROM patients p LEFT JOIN appointments ON patient_id = p.id
GROUP BY p.id
