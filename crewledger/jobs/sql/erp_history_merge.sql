SELECT history_key, invoice_id, (row_number() OVER versions)::INT AS version_no, status_code, total_amount_incl_tax,
       valid_from, lead(valid_from) OVER versions AS valid_to, (lead(history_key) OVER versions IS NULL)::INT AS active
FROM erp_invoices
WHERE invoice_id IS NOT NULL
WINDOW versions AS (PARTITION BY invoice_id ORDER BY valid_from NULLS FIRST, history_key)
