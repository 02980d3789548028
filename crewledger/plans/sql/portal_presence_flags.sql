SELECT freelancer_id,
       bool_or(log_name = 'corporate_info')::INT AS is_corporate_entity_registered,
       bool_or(log_name = 'timesheets')::INT AS is_activity_logged,
       bool_or(log_name = 'invoices')::INT AS is_invoiced,
       bool_or(log_name = 'erp_supplier')::INT AS is_erp_synced,
       max(created_date) FILTER (log_name = 'erp_supplier') AS erp_last_created_date,
       max(updated_date) FILTER (log_name = 'erp_supplier') AS erp_updated_date,
       bool_or(log_name = 'supplier_request')::INT AS is_erp_requested,
       bool_or(log_name = 'experience')::INT AS is_experience_verified,
       bool_or(log_name = 'documents')::INT AS are_compliance_docs_submitted,
       bool_or((log_name = 'terms' AND is_accepted = 1) IS TRUE)::INT AS is_tos_accepted,
       max(created_date) FILTER (log_name = 'terms' AND is_accepted = 1) AS tos_acceptance_date,
       bool_or((log_name = 'notifications' AND is_deleted = 0) IS TRUE)::INT AS has_active_alerts
FROM portal_log
WHERE freelancer_id IS NOT NULL
GROUP BY freelancer_id
