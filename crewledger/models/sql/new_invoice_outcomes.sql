-- What became of each invoice that was first seen in 2025 or later.
SELECT invoice_id, (count(rejection_reason) > 0)::INT AS rejected,
       min(payment_date)::DATE - first(received_date ORDER BY valid_from NULLS LAST, history_key)::DATE AS actual_days
FROM erp_invoices
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
HAVING min(valid_from) >= TIMESTAMP '2025-01-01'
