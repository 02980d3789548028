-- uses: invoice_reconciliation
WITH earlier_mapping AS (
    SELECT freelancer_id, max(erp_supplier_id) AS supplier_id, max(created_date) AS synced, max(updated_date) AS updated
    FROM portal_log
    WHERE log_name = 'erp_supplier' AND (created_date >= TIMESTAMP '2025-07-01') IS NOT TRUE
    GROUP BY freelancer_id
), earlier AS (
    SELECT p.erp_invoice_number, p.portal_invoice_id, p.erp_technical_invoice_id, p.freelancer_id,
           m.supplier_id AS mapped, e.supplier_id, m.synced, m.updated, e.invoice_code, p.status_code AS portal_status,
           e.status_code, s.label, e.rejection_reason, e.total_amount_excl_tax, e.total_amount_incl_tax, e.currency_id,
           p.invoice_date, p.created_date, e.received_date, e.due_date, e.payment_date, p.is_draft, e.active
    FROM portal_invoices p
    LEFT JOIN earlier_mapping m USING (freelancer_id)
    LEFT JOIN (FROM erp_invoices WHERE (valid_from >= TIMESTAMP '2025-07-01') IS NOT TRUE) e
           ON e.supplier_id = m.supplier_id AND e.supplier_invoice_number = p.erp_invoice_number
    LEFT JOIN lookups s ON s.list_name = 't_ord_invoice' AND s.code = e.status_code
    WHERE (p.created_date >= TIMESTAMP '2025-07-01') IS NOT TRUE AND (e.invoice_id IS NULL OR e.active = 1)
), changed AS (
    SELECT portal_invoice_id FROM (FROM earlier EXCEPT ALL FROM invoice_reconciliation)
    UNION
    SELECT portal_invoice_id FROM (FROM invoice_reconciliation EXCEPT ALL FROM earlier)
), counted AS (
    SELECT portal_invoice_id,
           (SELECT count(*) FROM earlier r WHERE r.portal_invoice_id = c.portal_invoice_id) AS rows_before,
           (SELECT count(*) FROM invoice_reconciliation r WHERE r.portal_invoice_id = c.portal_invoice_id) AS rows_after
    FROM changed c
)
SELECT portal_invoice_id,
       CASE WHEN rows_before = 0 THEN 'insert' WHEN rows_after = 0 THEN 'delete' ELSE 'update' END AS change_type,
       rows_before, rows_after
FROM counted
