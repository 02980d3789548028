-- uses: master_scope, mapped_invoices
WITH audited AS (
    SELECT DISTINCT ON (freelancer_id) freelancer_id, business_unit, approver_id
    FROM worker_profiles
    WHERE freelancer_id IS NOT NULL AND system_key IN (SELECT system_key FROM master_scope)
    ORDER BY freelancer_id, system_key DESC
)
SELECT a.*,
       CASE WHEN a.approver_id IS NULL THEN 'no_approver'
            WHEN EXISTS (FROM worker_profiles p WHERE p.freelancer_id = a.approver_id) THEN 'approver_not_engaged'
            ELSE 'unknown_approver' END AS finding,
       (SELECT count(*) FROM mapped_invoices i
        WHERE i.freelancer_id = a.freelancer_id AND is_submitted) AS invoices_sent
FROM audited a
WHERE NOT EXISTS (FROM worker_profiles p
                  WHERE p.freelancer_id = a.approver_id AND p.is_active = 1
                    AND p.engagement_status IN ('Active', 'Offboarding', 'Recruited'))
