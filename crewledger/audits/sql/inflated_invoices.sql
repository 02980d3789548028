-- uses: invoice_reconciliation, invoice_pairs
SELECT portal_invoice_id, count(*) AS result_rows,
       (SELECT count(*) FROM portal_invoices p WHERE p.portal_invoice_id = r.portal_invoice_id) AS portal_copies,
       (SELECT count(*) FROM invoice_pairs e WHERE e.portal_invoice_id = r.portal_invoice_id AND is_kept) AS erp_rows
FROM invoice_reconciliation r
GROUP BY portal_invoice_id
HAVING count(*) > 1
