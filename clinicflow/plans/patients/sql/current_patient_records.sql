-- The store after all writes, apart from the ids, of which the fresh ones are arbitrary.
SELECT record_ref, doc, from_seq AS last_seq FROM @patient_version_history WHERE is_current
