-- uses: mapped_invoices
SELECT portal_invoice_id, freelancer_id, erp_invoice_number, copies,
       CASE WHEN freelancer_id IS NULL THEN 'no_freelancer'
            WHEN NOT EXISTS (FROM worker_profiles w WHERE w.freelancer_id = p.freelancer_id) THEN 'unknown_freelancer'
            WHEN is_submitted AND trim(coalesce(erp_invoice_number, ''), ' ') = '' THEN 'no_number'
            WHEN invoice_date IS NULL OR created_date IS NULL THEN 'no_date'
            ELSE 'ok' END AS verdict
FROM mapped_invoices p
