SELECT DISTINCT ON (portal_invoice_id) portal_invoice_id, p.freelancer_id, system_key, business_unit,
       engagement_status, agreement_type,
       CASE WHEN system_key IS NULL THEN 'no_version'
            WHEN engagement_status IN ('Active', 'Offboarding', 'Recruited') THEN 'engaged'
            ELSE 'not_engaged' END AS finding
FROM portal_invoices p
LEFT JOIN worker_profiles w ON w.freelancer_id = p.freelancer_id
      AND active_start_time <= invoice_date AND coalesce(active_end_time, 'infinity') > invoice_date
ORDER BY portal_invoice_id, active_start_time DESC, system_key DESC
