-- uses: mapped_invoices
-- Each portal invoice with every ERP row that has its number and its mapped supplier.
SELECT p.portal_invoice_id, e.*, (e.active = 1 OR e.invoice_id IS NULL) IS TRUE AS is_kept
FROM mapped_invoices p
JOIN erp_invoices e ON e.supplier_invoice_number = p.erp_invoice_number AND e.supplier_id = p.mapped_supplier_id
