-- uses: invoice_pairs
SELECT p.status_code AS portal_status_id, e.status_code AS erp_status_code, min(label) AS erp_status_label,
       count(DISTINCT portal_invoice_id) AS invoices,
       count(DISTINCT portal_invoice_id) / sum(count(DISTINCT portal_invoice_id)) OVER (PARTITION BY p.status_code)
           AS invoice_share
FROM portal_invoices p
JOIN invoice_pairs e USING (portal_invoice_id)
LEFT JOIN lookups ON list_name = 't_ord_invoice' AND code = e.status_code
WHERE is_kept
GROUP BY p.status_code, e.status_code
