-- uses: master_scope, portal_presence_flags
WITH hr_details AS (
    SELECT h.freelancer_id, boss.email AS approver_email, boss.last_name || ' ' || boss.first_name AS approver_name,
           a.first_name AS candidate_first_name, a.last_name AS candidate_last_name, a.personal_email
    FROM hr_workers h
    LEFT JOIN hr_workers boss ON boss.freelancer_id = h.approver_id
    LEFT JOIN applicants a ON a.internal_profile_id = h.internal_profile_id
)
SELECT p.system_key, p.freelancer_id, p.internal_profile_id, p.primary_email, p.first_name, p.last_name,
       p.approver_id, h.approver_email, h.approver_name, p.profile_created_date, p.active_start_time,
       p.active_end_time, p.is_active, p.business_unit, p.worker_type, p.engagement_status, p.agreement_type,
       u.country_code, u.country_name, u.region, h.candidate_first_name, h.candidate_last_name, h.personal_email,
       ifnull(f.is_corporate_entity_registered, 0) AS is_corporate_entity_registered,
       ifnull(f.is_activity_logged, 0) AS is_activity_logged, ifnull(f.is_invoiced, 0) AS is_invoiced,
       ifnull(f.is_erp_synced, 0) AS is_erp_synced, f.erp_last_created_date, f.erp_updated_date,
       ifnull(f.is_erp_requested, 0) AS is_erp_requested, ifnull(f.is_experience_verified, 0) AS is_experience_verified,
       ifnull(f.are_compliance_docs_submitted, 0) AS are_compliance_docs_submitted,
       ifnull(f.is_tos_accepted, 0) AS is_tos_accepted, f.tos_acceptance_date,
       ifnull(f.has_active_alerts, 0) AS has_active_alerts
FROM worker_profiles p
JOIN business_units u ON u.business_unit_code = p.business_unit AND u.is_active_entity = 1
LEFT JOIN hr_details h ON h.freelancer_id = p.freelancer_id
LEFT JOIN portal_presence_flags f ON f.freelancer_id = p.freelancer_id
WHERE p.system_key IN (SELECT system_key FROM master_scope)
