-- uses: mapped_invoices, invoice_pairs
SELECT portal_invoice_id, freelancer_id, mapped_supplier_id,
       CASE WHEN portal_invoice_id IN (SELECT portal_invoice_id FROM invoice_pairs WHERE is_kept) THEN 'matched'
            WHEN portal_invoice_id IN (SELECT portal_invoice_id FROM invoice_pairs) THEN 'inactive_only'
            WHEN is_draft = 1 THEN 'draft'
            WHEN trim(coalesce(erp_invoice_number, ''), ' ') = '' THEN 'no_number'
            WHEN mapped_supplier_id IS NULL THEN 'no_supplier'
            WHEN erp_invoice_number IN (SELECT supplier_invoice_number FROM erp_invoices) THEN 'other_supplier'
            ELSE 'not_in_erp' END AS outcome
FROM mapped_invoices
