SELECT id, name, CASE WHEN in_name AND in_id THEN 'both'
       WHEN in_id THEN 'id' ELSE 'name' END AS matched_on
FROM (SELECT *, contains(lower(name), 'ada') AS in_name, contains(lower(id), 'ada') AS in_id
      FROM @patient_objects)
WHERE in_name OR in_id
