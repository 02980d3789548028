-- uses: current_invoices, mapped_invoices
-- Each current ERP invoice that pairs with the portal, with the freelancer who submitted it first.
SELECT DISTINCT ON (invoice_id) e.*, p.freelancer_id
FROM current_invoices e
JOIN mapped_invoices p ON p.erp_invoice_number = e.supplier_invoice_number AND p.mapped_supplier_id = e.supplier_id
ORDER BY invoice_id, portal_invoice_id
