SELECT DISTINCT ON (freelancer_id) freelancer_id, system_key, agreement_type, active_end_time
FROM worker_profiles
WHERE agreement_type <> 'Undefined'
ORDER BY freelancer_id, active_end_time DESC NULLS LAST, system_key DESC
