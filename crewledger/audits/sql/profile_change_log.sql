WITH fields AS (
    SELECT system_key, freelancer_id, active_start_time,
           unnest(['business_unit', 'worker_type', 'engagement_status', 'agreement_type', 'employed_by',
                   'approver_id']) AS field_name,
           unnest([business_unit, worker_type, engagement_status, agreement_type, employed_by,
                   approver_id::VARCHAR]) AS new_value
    FROM worker_profiles
    WHERE freelancer_id IS NOT NULL
)
SELECT system_key, field_name, freelancer_id, active_start_time AS changed_at,
       lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY freelancer_id, field_name ORDER BY active_start_time NULLS FIRST, system_key)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
