-- Each ERP invoice's active version, or the last loaded of several.
SELECT *
FROM erp_invoices
WHERE history_key IN (SELECT max(history_key) FROM erp_invoices
                      WHERE active = 1 AND invoice_id IS NOT NULL GROUP BY invoice_id)
