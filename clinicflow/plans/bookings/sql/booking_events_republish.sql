SELECT id, json_object('event', 'AppointmentCreated', 'appointmentId', id, 'patientId', patient_id,
                       'doctorId', doctor_id,
                       'time', strftime(slot_time, '%Y-%m-%dT%H:%M:%S'))::VARCHAR AS payload
FROM appointments
