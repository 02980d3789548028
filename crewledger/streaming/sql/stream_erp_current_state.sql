SELECT DISTINCT ON (invoice_id) invoice_id, history_key, supplier_id, status_code, total_amount_incl_tax, currency_id,
       due_date, payment_date, valid_from, count(*) OVER (PARTITION BY invoice_id) AS versions
FROM erp_invoices
WHERE invoice_id IS NOT NULL
ORDER BY invoice_id, valid_from DESC NULLS LAST, history_key DESC
