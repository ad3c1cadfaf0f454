SELECT d::INT AS weekday, h::INT AS hour_of_day, count(id) AS bookings,
       count(DISTINCT nullif(doctor_id, '')) AS doctor_count,
       count(id) / greatest((SELECT count(slot_time) FROM appointments), 1) AS share
FROM (SELECT range // 24 + 1 AS d, range % 24 AS h FROM range(168))
LEFT JOIN appointments ON isodow(slot_time) = d AND hour(slot_time) = h
GROUP BY d, h
