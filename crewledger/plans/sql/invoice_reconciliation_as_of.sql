WITH entered AS (
    SELECT DISTINCT p.*, (SELECT max(erp_supplier_id) FROM portal_log l
                          WHERE l.log_name = 'erp_supplier' AND l.freelancer_id = p.freelancer_id
                            AND l.created_date < TIMESTAMP '2025-07-01') AS mapped_supplier_id
    FROM portal_invoices p
    WHERE p.created_date < TIMESTAMP '2025-07-01'
), in_force AS (
    SELECT DISTINCT ON (invoice_id) *
    FROM erp_invoices
    WHERE invoice_id IS NOT NULL AND valid_from < TIMESTAMP '2025-07-01'
    ORDER BY invoice_id, valid_from DESC, history_key DESC
)
SELECT p.portal_invoice_id, e.invoice_id, p.freelancer_id, p.mapped_supplier_id, e.status_code AS erp_status_code,
       e.total_amount_incl_tax AS amount_gross, e.currency_id AS currency, e.payment_date
FROM entered p
LEFT JOIN in_force e ON e.supplier_invoice_number = p.erp_invoice_number AND e.supplier_id = p.mapped_supplier_id
