WITH fields AS (
    SELECT seq, obj, obj ->> 'patientId' AS p, obj ->> 'doctorId' AS d, obj ->> 'time' AS t,
           regexp_extract(t, '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)'
                             || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$', 1) AS local_text,
           TRY_CAST(left(local_text, 26) AS TIMESTAMP) AS slot
    FROM @request_objects
    WHERE route = 'POST /appointments'
), judged AS (
    SELECT *, CASE WHEN obj IS NULL THEN 'bad_body'
                   WHEN '' IN (coalesce(p, ''), coalesce(d, ''), coalesce(t, ''))
                   THEN 'missing_field'
                   WHEN length(p) > 255 OR length(d) > 255 THEN 'too_long'
                   WHEN slot IS NULL THEN 'bad_time'
                   ELSE 'booked' END AS outcome
    FROM fields
)
SELECT seq, outcome,
       (SELECT coalesce(max(id), 0) FROM appointments) + row_number() OVER (ORDER BY seq)
           AS appointment_id,
       p AS patient_id, d AS doctor_id, slot AS slot_time, t AS event_time
FROM judged WHERE outcome = 'booked'
UNION ALL
SELECT seq, outcome, NULL, NULL, NULL, NULL, NULL FROM judged WHERE outcome <> 'booked'
