-- uses: supplier_mapping, invoice_pairs
SELECT p.erp_invoice_number, p.portal_invoice_id, p.erp_technical_invoice_id, p.freelancer_id,
       m.supplier_id AS mapped_supplier_id, e.supplier_id AS erp_actual_supplier_id,
       m.erp_created_date AS supplier_sync_date, m.erp_updated_date AS supplier_last_update,
       e.invoice_code AS erp_invoice_code, p.status_code AS portal_status_id, e.status_code AS erp_status_code,
       s.label AS erp_status_label, e.rejection_reason, e.total_amount_excl_tax AS amount_net,
       e.total_amount_incl_tax AS amount_gross, e.currency_id AS currency, p.invoice_date AS portal_invoice_date,
       p.created_date AS portal_created_date, e.received_date AS erp_received_date, e.due_date AS erp_due_date,
       e.payment_date AS erp_payment_date, p.is_draft, e.active AS is_erp_record_active
FROM portal_invoices p
LEFT JOIN supplier_mapping m USING (freelancer_id)
LEFT JOIN invoice_pairs e USING (portal_invoice_id)
LEFT JOIN lookups s ON s.list_name = 't_ord_invoice' AND s.code = e.status_code
WHERE e.is_kept IS NOT FALSE
