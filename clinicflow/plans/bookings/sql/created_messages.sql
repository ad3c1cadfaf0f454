-- The messages that billing prices.
SELECT msg_offset, arrival_ts, obj ->> 'appointmentId' AS appointment_id,
       obj ->> 'patientId' AS patient_id, obj ->> 'doctorId' AS doctor_id
FROM @message_objects
WHERE (obj ->> 'event') = 'AppointmentCreated'
