SELECT history_key, invoice_id, valid_from,
       lag(total_amount_excl_tax) OVER versions AS old_net, total_amount_excl_tax AS new_net,
       lag(total_amount_incl_tax) OVER versions AS old_gross, total_amount_incl_tax AS new_gross,
       lag(due_date) OVER versions AS old_due_date, due_date AS new_due_date
FROM erp_invoices
WHERE invoice_id IS NOT NULL
WINDOW versions AS (PARTITION BY invoice_id ORDER BY valid_from NULLS FIRST, history_key)
QUALIFY row_number() OVER versions > 1
    AND (old_net IS DISTINCT FROM new_net OR old_gross IS DISTINCT FROM new_gross
         OR old_due_date IS DISTINCT FROM new_due_date)
