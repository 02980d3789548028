-- uses: mapped_invoices
SELECT portal_invoice_id, freelancer_id, erp_invoice_number, mapped_supplier_id,
       count(DISTINCT supplier_id) FILTER (supplier_id <> mapped_supplier_id) AS other_suppliers,
       min(supplier_id) FILTER (supplier_id <> mapped_supplier_id) AS other_supplier_id,
       bool_or(supplier_id = mapped_supplier_id)::INT AS has_own_match
FROM mapped_invoices
JOIN erp_invoices ON supplier_invoice_number = erp_invoice_number AND active = 1
GROUP BY ALL
HAVING other_suppliers > 0
