-- uses: master_scope
WITH signs AS (
    SELECT freelancer_id, created_date FROM portal_log WHERE log_name = 'timesheets'
    UNION ALL
    SELECT freelancer_id, created_date FROM portal_invoices WHERE is_draft IS DISTINCT FROM 1
), audited AS (
    SELECT DISTINCT ON (freelancer_id) *
    FROM worker_profiles
    WHERE freelancer_id IS NOT NULL AND system_key IN (SELECT system_key FROM master_scope)
    ORDER BY freelancer_id, system_key DESC
), latest AS (
    SELECT freelancer_id, max(created_date) AS last_activity FROM signs GROUP BY freelancer_id
)
SELECT freelancer_id, business_unit, last_activity,
       (DATE '2026-01-01' - coalesce(last_activity, profile_created_date)::DATE)::INT AS idle_days
FROM audited
LEFT JOIN latest USING (freelancer_id)
WHERE idle_days IS NULL OR idle_days > 90
