-- uses: invoice_reconciliation, mapped_invoices, invoice_pairs
SELECT portal_invoice_id, freelancer_id, erp_invoice_number, mapped_supplier_id, count(*) AS erp_rows,
       last(e.status_code ORDER BY history_key) AS last_status_code
FROM mapped_invoices p
JOIN invoice_pairs e USING (portal_invoice_id)
WHERE portal_invoice_id NOT IN (SELECT portal_invoice_id FROM invoice_reconciliation)
GROUP BY ALL
