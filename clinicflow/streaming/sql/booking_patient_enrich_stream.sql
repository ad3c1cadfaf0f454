SELECT msg_offset, patient_id, doctor_id, id IS NOT NULL AS known_patient,
       obj ->> 'name' AS patient_name,
       obj ->> 'gender' AS gender, obj ->> 'condition' AS patient_condition
FROM @created_messages LEFT JOIN @patient_objects ON id = patient_id
