WITH fields AS (
    SELECT system_key,
           unnest(['approver_id', 'internal_profile_id', 'first_name', 'last_name', 'email']) AS field_name,
           unnest([h.approver_id::VARCHAR, h.internal_profile_id::VARCHAR, h.first_name, h.last_name, h.email])
               AS hr_value,
           freelancer_id,
           unnest([p.approver_id::VARCHAR, p.internal_profile_id::VARCHAR, p.first_name, p.last_name, primary_email])
               AS warehouse_value
    FROM worker_profiles p
    JOIN hr_workers h USING (freelancer_id)
    WHERE is_active = 1
)
SELECT DISTINCT *
FROM fields
WHERE lower(trim(hr_value, ' ')) IS DISTINCT FROM lower(trim(warehouse_value, ' '))
