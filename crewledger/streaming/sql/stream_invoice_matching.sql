-- uses: mapped_invoices, invoice_pairs
SELECT portal_invoice_id, history_key, freelancer_id, supplier_id, e.status_code AS erp_status_code,
       total_amount_incl_tax AS amount_gross, currency_id AS currency
FROM mapped_invoices
JOIN invoice_pairs e USING (portal_invoice_id)
WHERE is_kept
