-- uses: mapped_invoices, current_invoices
WITH portal AS (
    FROM mapped_invoices LEFT JOIN (SELECT DISTINCT * FROM portal_claims) USING (portal_invoice_id) WHERE is_submitted
), by_number AS (
    SELECT portal_invoice_id, invoice_id, 'number' AS outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY mapped_supplier_id, erp_invoice_number
                                       ORDER BY portal_invoice_id) AS turn FROM portal) p
    JOIN (SELECT *, row_number() OVER (PARTITION BY supplier_id, supplier_invoice_number
                                       ORDER BY invoice_id) AS turn FROM current_invoices) e
      ON supplier_id = mapped_supplier_id AND supplier_invoice_number = erp_invoice_number AND e.turn = p.turn
), by_keys AS (
    FROM by_number
    UNION ALL
    SELECT min(portal_invoice_id), invoice_id, 'technical_id'
    FROM (FROM portal ANTI JOIN by_number USING (portal_invoice_id))
    JOIN (FROM current_invoices ANTI JOIN by_number USING (invoice_id)) ON invoice_id = erp_technical_invoice_id
    GROUP BY invoice_id
), pairs AS (
    FROM by_keys
    UNION ALL
    SELECT portal_invoice_id, invoice_id, 'amount'
    FROM (FROM portal ANTI JOIN by_keys USING (portal_invoice_id)) p
    JOIN (FROM current_invoices ANTI JOIN by_keys USING (invoice_id)) e
      ON supplier_id = mapped_supplier_id AND e.currency_id = p.currency_id AND total_amount_incl_tax = claimed_gross
     AND received_date::DATE - created_date::DATE BETWEEN 0 AND 14
    QUALIFY count(*) OVER (PARTITION BY portal_invoice_id) = 1 AND count(*) OVER (PARTITION BY invoice_id) = 1
)
FROM pairs
UNION ALL
SELECT portal_invoice_id, NULL, 'portal_only' FROM portal ANTI JOIN pairs USING (portal_invoice_id)
UNION ALL
SELECT NULL, invoice_id, 'erp_only' FROM current_invoices ANTI JOIN pairs USING (invoice_id)
