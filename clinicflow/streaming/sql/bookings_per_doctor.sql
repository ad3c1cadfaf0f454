-- The true counts, which the summary of the busiest doctors equals while all of them fit in it.
SELECT doctor_id, count(*) AS bookings_estimate, (sum(count(*)) OVER ())::BIGINT AS total_bookings
FROM @created_messages
WHERE doctor_id <> ''
GROUP BY doctor_id
